-- uses: current_calls, end_codes
SELECT tenant_name, attempt, count(*) AS calls, count(*) FILTER (talk_time > 0) AS connected,
       count(*) FILTER (ending = 'busy') AS busy, count(caller_login_id) AS manual_calls,
       count(*) FILTER (caller_login_id IS NULL AND talk_time = 0 AND ending IN ('menu', 'system')) AS autodials,
       connected / calls AS connect_rate
FROM (
    SELECT *, row_number() OVER (PARTITION BY global_interaction_id ORDER BY start_time, call_id)::INT AS attempt
    FROM current_calls LEFT JOIN end_codes ON disposition IS NOT DISTINCT FROM code
    WHERE call_type = 'out' AND media_type = 'VOICE' AND start_time IS NOT NULL AND global_interaction_id IS NOT NULL
)
GROUP BY tenant_name, attempt
