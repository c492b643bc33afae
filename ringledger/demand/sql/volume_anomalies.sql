-- uses: current_calls
WITH counted AS (
    SELECT tenant_name, date_trunc('hour', start_time_msk) AS hour_start, count(*) AS n
    FROM current_calls WHERE call_type = 'in' AND tenant_name IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT tenant_name,
           unnest(generate_series(TIMESTAMP '2021-11-29', TIMESTAMP '2022-01-30 20:00', INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT tenant_name FROM counted)
), compared AS (
    SELECT tenant_name, hour_start, ifnull(n, 0) AS calls,
           avg(ifnull(n, 0)) OVER (PARTITION BY tenant_name, isodow(hour_start), hour(hour_start)
                                   ORDER BY hour_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS expected
    FROM grid LEFT JOIN counted USING (tenant_name, hour_start)
)
SELECT *, (calls - expected) / sqrt(expected + 1) AS score, if(score > 0, 'surge', 'drop') AS kind
FROM compared
WHERE hour_start >= TIMESTAMP '2021-12-27' AND abs(score) > 3
