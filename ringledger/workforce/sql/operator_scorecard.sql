-- uses: current_calls
SELECT *, rank() OVER (PARTITION BY week_start ORDER BY talked DESC) AS week_rank
FROM (
    SELECT operator_id, date_trunc('week', start_time_msk)::DATE AS week_start, count(*) AS calls,
           count(*) FILTER (talk_time > 0) AS talked,
           count(*) FILTER (disposition IN ('TRANSFERRED', 'CALLER_TRANSFERRED', 'FORWARDED')) AS transfers,
           avg(talk_time::BIGINT + ifnull(hold_time, 0) + ifnull(acw_time, 0)) FILTER (talk_time > 0) AS mean_handle
    FROM current_calls
    WHERE operator_id IS NOT NULL AND start_time IS NOT NULL
    GROUP BY ALL
)
