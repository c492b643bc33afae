-- uses: metric_mart
WITH sums AS (
    SELECT dt_d::DATE AS report_day, client, media_type, metric_order,
           {'top': (sum(chisl) * 10000)::HUGEINT, 'bottom': nullif(sum(znam), 0)::HUGEINT * 10000} AS fraction
    FROM metric_mart WHERE call_type = 'in' AND dt_d IS NOT NULL
    GROUP BY report_day, client, media_type, metric_order
), wide AS (
    SELECT report_day, client, media_type, map(list(metric_order), list(fraction)) AS m FROM sums GROUP BY ALL
)
SELECT report_day, client, media_type,
       m[1].top / m[1].bottom AS sl, m[2].top / m[2].bottom AS sl_plan,
       m[3].top / m[3].bottom AS lcr, m[4].top / m[4].bottom AS lcr_plan,
       m[5].top / m[5].bottom AS aht, m[6].top / m[6].bottom AS aht_plan,
       m[7].top / m[7].bottom AS awt,
       m[1].top * m[2].bottom >= m[2].top * m[1].bottom AS sl_met,
       m[3].top * m[4].bottom <= m[4].top * m[3].bottom AS lcr_met,
       m[5].top * m[6].bottom <= m[6].top * m[5].bottom AS aht_met
FROM wide
