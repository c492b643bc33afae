-- uses: metric_mart
SELECT week_start, client,
       row_number() OVER (PARTITION BY week_start, client
                          ORDER BY lost / eligible DESC, eligible DESC, tenant NULLS LAST, service NULLS LAST)::INT
           AS place,
       tenant, service, lost, eligible, lost / eligible AS lcr
FROM (
    SELECT date_trunc('week', dt_d)::DATE AS week_start, client, tenant, service,
           sum(chisl)::BIGINT AS lost, sum(znam)::BIGINT AS eligible
    FROM metric_mart WHERE metric_order = 3 AND dt_d IS NOT NULL AND client IS NOT NULL
    GROUP BY ALL
)
WHERE lost > 0 AND eligible > 0
QUALIFY place <= 3
