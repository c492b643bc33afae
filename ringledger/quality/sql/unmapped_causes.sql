WITH entries AS (
    SELECT [tenant_name, ifnull(service_name, '0')] AS exact_name, date_start,
           ifnull(date_end, TIMESTAMP '9999-12-31') AS date_end,
           [lower(trim(regexp_replace(part, '[ \t\r\n\x{00A0}]+', ' ', 'g'), ' ')) FOR part IN exact_name] AS loose_name
    FROM service_dictionary
), unmapped AS (
    SELECT *, [tenant_name, ifnull(service_name, '0')] AS exact_name,
           [lower(trim(regexp_replace(part, '[ \t\r\n\x{00A0}]+', ' ', 'g'), ' ')) FOR part IN exact_name] AS loose_name
    FROM call_detail c
    WHERE NOT EXISTS (
        SELECT 1 FROM entries e
        WHERE e.exact_name[1] = c.tenant_name AND e.exact_name[2] = ifnull(c.service_name, '0')
          AND c.start_time BETWEEN date_start AND date_end)
)
SELECT tenant_name, service_name, cause, count(*) AS records,
       min(start_time) AS first_start, max(start_time) AS last_start
FROM (
    SELECT *, CASE
        WHEN tenant_name IS NULL OR start_time IS NULL THEN 'incomplete_record'
        WHEN NOT EXISTS (SELECT 1 FROM entries e WHERE e.loose_name = u.loose_name) THEN 'not_listed'
        WHEN NOT EXISTS (SELECT 1 FROM entries e WHERE e.exact_name = u.exact_name) THEN 'spelt_differently'
        WHEN start_time < (SELECT min(date_start) FROM entries e WHERE e.exact_name = u.exact_name)
            THEN 'before_first_version'
        WHEN start_time > (SELECT max(date_end) FROM entries e WHERE e.exact_name = u.exact_name)
            THEN 'after_last_version'
        ELSE 'gap_in_versions' END AS cause
    FROM unmapped u
)
GROUP BY ALL
