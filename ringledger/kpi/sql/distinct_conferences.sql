-- uses: directed_calls
SELECT date_trunc('month', start_time_msk)::DATE AS report_month, tenant_name, media_type,
       count(*) FILTER (disposition = 'CONFERENCED') AS conference_records,
       count(DISTINCT global_interaction_id) FILTER (disposition = 'CONFERENCED') AS conferences
FROM directed_calls
WHERE call_type IN ('in', 'out')
GROUP BY ALL
