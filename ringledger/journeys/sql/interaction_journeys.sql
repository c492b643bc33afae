-- uses: inbound_legs
SELECT global_interaction_id, min(start_time) AS started_at, first(tenant_name ORDER BY leg) AS tenant_name,
       count(*) AS legs,
       count(*) FILTER (disposition IN ('TRANSFERRED', 'CALLER_TRANSFERRED', 'FORWARDED')) AS transfers,
       string_agg(ifnull(service_name, '0'), '>' ORDER BY leg) AS route,
       last(disposition ORDER BY leg) AS last_disposition, count(DISTINCT callee_login_id) AS operators,
       sum(ifnull(queue_time, 0)::BIGINT + ifnull(pending_time, 0))::BIGINT AS wait_seconds,
       sum(ifnull(talk_time, 0))::BIGINT AS talk_seconds
FROM inbound_legs
GROUP BY global_interaction_id
