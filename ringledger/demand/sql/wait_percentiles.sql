-- uses: current_calls
SELECT tenant_name, media_type, week_start, calls,
       waits[(calls * 50 + 99) // 100] AS p50, waits[(calls * 80 + 99) // 100] AS p80,
       waits[(calls * 95 + 99) // 100] AS p95, waits[(calls * 99 + 99) // 100] AS p99, waits[calls] AS longest
FROM (
    SELECT tenant_name, media_type, date_trunc('week', start_time_msk)::DATE AS week_start, count(*) AS calls,
           list_sort(list(queue_time::BIGINT + pending_time)) AS waits
    FROM current_calls
    WHERE call_type = 'in' AND start_time IS NOT NULL AND talk_time > 0 AND queue_time >= 0 AND pending_time >= 0
    GROUP BY ALL
)
