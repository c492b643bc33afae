-- uses: mapped_calls
WITH days AS (
    SELECT client, call_type, media_type, start_time_msk::DATE AS report_day, count(*) AS n
    FROM mapped_calls WHERE call_type IN ('in', 'out') GROUP BY ALL
), matched AS (
    SELECT d.*, count(t.date_end) AS dated, count(t.date_start) AS dated_or_open
    FROM days d
    LEFT JOIN client_targets t
      ON d.client = t.client AND d.call_type = t.call_type AND d.media_type = t.media_type
     AND d.report_day BETWEEN t.date_start::DATE AND ifnull(t.date_end::DATE, DATE '9999-12-31')
    GROUP BY ALL
)
SELECT client, call_type, media_type, sum(n)::BIGINT AS records, sum(if(dated = 0, n, 0))::BIGINT AS no_target,
       sum(if(dated > 1, n, 0))::BIGINT AS several_targets,
       sum(if(dated = 0 AND dated_or_open > 0, n, 0))::BIGINT AS open_end_only
FROM matched
GROUP BY ALL
