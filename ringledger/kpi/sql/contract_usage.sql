-- uses: mapped_calls
SELECT * EXCLUDE (call_id, talk_time), count(*) AS calls, count(*) FILTER (talk_time > 0) AS talked,
       sum(if(talk_time > 0, talk_time, 0))::BIGINT AS talk_seconds
FROM (
    SELECT DISTINCT call_id, talk_time, date_trunc('month', start_time_msk)::DATE AS report_month,
           org_name, inn, kpp, covenant, media_type, call_type
    FROM mapped_calls
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY call_id)
)
WHERE call_type IN ('in', 'out')
GROUP BY ALL
