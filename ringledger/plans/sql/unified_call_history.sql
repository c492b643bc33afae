-- uses: mapped_calls
SELECT 'current' AS origin, call_id, start_time_msk, client, tenant, service, media_type, call_type, disposition,
       from_phone, custom1 AS subject, duration, queue_time, pending_time, talk_time, hold_time, acw_time
FROM (SELECT * FROM mapped_calls QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY call_id))
WHERE call_type IN ('in', 'out')
UNION
SELECT 'legacy', call_id, start_time + INTERVAL 3 HOUR, tenant_service_name, tenant_name_new, service_name_new,
       media_type, call_type, disposition,
       from_phone, custom1, duration, queue_time, pending_time, talk_time, hold_time, acw_time
FROM call_detail_legacy
WHERE call_type IN ('in', 'out')
