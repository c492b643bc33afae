-- uses: current_calls
WITH ended AS (
    SELECT *, date_trunc('second', start_time_msk) + to_seconds(duration) AS hang_up
    FROM current_calls
    WHERE operator_id IS NOT NULL AND start_time IS NOT NULL AND duration > 0 AND talk_time > 0
), busy AS (
    SELECT operator_id, hang_up - to_seconds(talk_time::BIGINT + greatest(hold_time, 0)) AS begins,
           hang_up + to_seconds(greatest(acw_time, 0)) AS ends
    FROM ended
), steps AS (
    SELECT operator_id, begins::DATE AS report_day, unnest([epoch(begins), epoch(ends)])::BIGINT AS moment,
           unnest([1, -1]) AS step
    FROM busy
), stretches AS (
    SELECT *, sum(step) OVER in_order AS depth, ifnull(lead(moment) OVER in_order - moment, 0) AS lasts
    FROM steps WINDOW in_order AS (PARTITION BY operator_id, report_day ORDER BY moment)
)
SELECT operator_id, report_day, count(*) // 2 AS calls, sum(depth * lasts)::BIGINT AS summed_seconds,
       sum(sign(depth) * lasts)::BIGINT AS busy_seconds, sum(lasts)::BIGINT AS span_seconds,
       busy_seconds / span_seconds AS occupancy
FROM stretches
GROUP BY operator_id, report_day
