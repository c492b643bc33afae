-- uses: daily_kpi_vs_plan
WITH missed AS (
    SELECT *, if(lag(report_day) OVER (PARTITION BY client, media_type ORDER BY report_day) = report_day - 1,
                 NULL, report_day) AS opens
    FROM daily_kpi_vs_plan WHERE NOT sl_met
)
SELECT client, media_type, first_day, max(report_day) AS last_day, count(*)::INT AS streak_days,
       min(sl) AS worst_sl, first(report_day ORDER BY sl, report_day) AS worst_day
FROM (SELECT *, max(opens) OVER (PARTITION BY client, media_type ORDER BY report_day) AS first_day FROM missed)
GROUP BY client, media_type, first_day
