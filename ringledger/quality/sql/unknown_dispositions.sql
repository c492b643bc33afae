-- uses: end_codes
SELECT tenant_name, disposition, count(*) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY tenant_name) AS tenant_share,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM call_detail LEFT JOIN end_codes ON disposition IS NOT DISTINCT FROM code
GROUP BY tenant_name, disposition, ending
QUALIFY ending IS NULL
