SELECT DISTINCT date_trunc('month', start_time)::TIMESTAMP AS dt_m, tenant_service_name AS client,
       tenant_name_new AS tenant, service_name_new AS service, media_type, call_type
FROM call_detail_legacy
WHERE call_type IN ('in', 'out')
