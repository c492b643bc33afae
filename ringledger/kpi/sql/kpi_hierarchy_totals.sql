-- uses: metric_mart
SELECT *, chisl::DOUBLE / nullif(znam, 0) AS ratio
FROM (
    SELECT date_trunc('month', dt_d)::DATE AS report_month, call_type, metric_order,
           ['all', 'client', 'tenant', 'service'][depth + 1] AS grain,
           if(depth >= 1, client, NULL) AS client, if(depth >= 2, tenant, NULL) AS tenant,
           if(depth >= 3, service, NULL) AS service, sum(chisl) AS chisl, sum(znam) AS znam
    FROM (SELECT *, unnest(range(4)) AS depth FROM metric_mart WHERE dt_d IS NOT NULL)
    GROUP BY ALL
)
