-- uses: current_calls
SELECT *, product(1 - gave_up / at_risk) OVER (PARTITION BY tenant_name, media_type ORDER BY waited) AS still_waiting
FROM (
    SELECT tenant_name, media_type, queue_time AS waited, at_risk, count(*) AS gave_up
    FROM (
        SELECT *, count(*) OVER (PARTITION BY tenant_name, media_type ORDER BY queue_time DESC) AS at_risk
        FROM current_calls WHERE call_type = 'in' AND media_type IN ('VOICE', 'CHAT') AND queue_time > 0
    )
    WHERE disposition = 'ABANDONED_QUEUE'
    GROUP BY ALL
)
