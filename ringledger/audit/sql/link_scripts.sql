-- uses: unique_tables
SELECT * FROM scripts_and_tables
UNION ALL
SELECT (SELECT ifnull(max(id), 0) FROM scripts_and_tables) + row_number() OVER (ORDER BY table_name),
       min(id_script), t.id_table
FROM job_configs
JOIN unique_tables t USING (table_name)
JOIN (SELECT script_name, min(id) AS id_script FROM scripts_info GROUP BY script_name HAVING count(*) = 1)
     USING (script_name)
WHERE NOT EXISTS (SELECT 1 FROM scripts_and_tables link WHERE link.id_table = t.id_table)
GROUP BY table_name, t.id_table
