-- uses: metric_mart
WITH days AS (
    SELECT client, metric_order, dt_d::DATE AS report_day, sum(chisl) AS chisl, sum(znam) AS znam
    FROM metric_mart WHERE call_type = 'in' AND dt_d IS NOT NULL AND metric_order IN (1, 3, 5, 7)
    GROUP BY ALL
), aged AS (
    SELECT a.client, a.metric_order, a.report_day, a.report_day - b.report_day AS age, b.chisl, b.znam
    FROM days a JOIN days b ON a.client IS NOT DISTINCT FROM b.client AND a.metric_order = b.metric_order
     AND b.report_day BETWEEN a.report_day - 13 AND a.report_day
)
SELECT client, metric_order, report_day,
       sum(chisl) FILTER (age = 0)::DOUBLE / nullif(sum(znam) FILTER (age = 0), 0) AS day_value,
       sum(chisl) FILTER (age < 7)::DOUBLE / nullif(sum(znam) FILTER (age < 7), 0) AS week_value,
       sum(chisl) FILTER (age >= 7)::DOUBLE / nullif(sum(znam) FILTER (age >= 7), 0) AS previous_week_value
FROM aged
GROUP BY client, metric_order, report_day
