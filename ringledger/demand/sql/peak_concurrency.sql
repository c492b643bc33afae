-- Counts the calls in every single second.
-- uses: current_calls
WITH occupied AS (
    SELECT tenant_name, date_trunc('second', start_time_msk) + to_seconds(unnest(range(duration))) AS moment
    FROM current_calls
    WHERE media_type = 'VOICE' AND start_time IS NOT NULL AND duration BETWEEN 1 AND 86400
)
SELECT tenant_name, date_trunc('hour', moment) AS hour_start, max(lines) AS peak_calls,
       min({'fewer': -lines, 'moment': moment}).moment AS peak_time, sum(lines)::BIGINT AS line_seconds
FROM (SELECT tenant_name, moment, count(*) AS lines FROM occupied GROUP BY ALL)
GROUP BY tenant_name, hour_start
