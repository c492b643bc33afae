SELECT * FROM scripts_info
UNION ALL
SELECT (SELECT ifnull(max(id), 0) FROM scripts_info) + row_number() OVER (ORDER BY script_name),
       script_name, min(customer), TIMESTAMP '1970-01-01'
FROM job_configs j
WHERE script_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM scripts_info s WHERE s.script_name = j.script_name)
GROUP BY script_name
