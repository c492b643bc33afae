SELECT tenant_name, service_name, count(*) AS records, count(*) FILTER (matches = 0) AS unmapped,
       count(*) FILTER (matches > 1) AS multiplied, sum(greatest(matches - 1, 0))::BIGINT AS extra_rows
FROM (
    SELECT tenant_name, service_name, (
        SELECT count(*) FROM service_dictionary d
        WHERE d.tenant_name = c.tenant_name AND ifnull(d.service_name, '0') = ifnull(c.service_name, '0')
          AND c.start_time BETWEEN d.date_start AND ifnull(d.date_end, TIMESTAMP '9999-12-31')
    ) AS matches
    FROM call_detail c
)
GROUP BY tenant_name, service_name
HAVING unmapped + multiplied > 0
