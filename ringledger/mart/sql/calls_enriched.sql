-- uses: mapped_calls
SELECT call_id, call_type, start_time_msk, start_time_msk + to_seconds(duration) AS end_time_msk, operator_id,
       client, tenant, service, flag_motiv, flag_monitoring, flag_act, org_name, covenant, inn, kpp
FROM mapped_calls
