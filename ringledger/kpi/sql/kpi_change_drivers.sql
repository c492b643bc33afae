-- uses: metric_mart
WITH weekly AS (
    SELECT client, metric_order, date_trunc('week', dt_d)::DATE AS week_start, tenant, service,
           ifnull(sum(chisl), 0)::DOUBLE AS c, ifnull(sum(znam), 0)::DOUBLE AS z
    FROM metric_mart WHERE call_type = 'in' AND dt_d IS NOT NULL AND metric_order IN (1, 3, 5, 7) GROUP BY ALL
), paired AS (
    SELECT ifnull(n.client, o.client) AS client, ifnull(n.metric_order, o.metric_order) AS metric_order,
           ifnull(n.week_start, o.week_start + 7) AS week_start,
           ifnull(n.tenant, o.tenant) AS tenant, ifnull(n.service, o.service) AS service,
           ifnull(n.c, 0) AS c, ifnull(n.z, 0) AS z, ifnull(o.c, 0) AS c0, ifnull(o.z, 0) AS z0
    FROM weekly n FULL JOIN weekly o
      ON n.metric_order = o.metric_order AND n.week_start = o.week_start + 7 AND n.client IS NOT DISTINCT FROM o.client
     AND n.tenant IS NOT DISTINCT FROM o.tenant AND n.service IS NOT DISTINCT FROM o.service
), totalled AS (
    SELECT *, sum(z) OVER unit AS total, sum(z0) OVER unit AS total0
    FROM paired WINDOW unit AS (PARTITION BY client, metric_order, week_start)
)
SELECT client, metric_order, week_start, tenant, service, c0 / total0 AS part_before,
       if(z0 = 0, c / total, (z / total) * (c0 / z0)) AS part_at_old_rate, c / total AS part_after
FROM totalled WHERE total > 0 AND total0 > 0
