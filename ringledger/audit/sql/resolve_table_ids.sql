SELECT seq, table_name, if(count(id) = 1, min(id), NULL) AS id_table,
       CASE count(id) WHEN 0 THEN 'unknown' WHEN 1 THEN 'resolved' ELSE 'ambiguous' END AS outcome
FROM (SELECT DISTINCT seq, table_name FROM run_events WHERE type_log = 'table')
LEFT JOIN tables_info USING (table_name)
GROUP BY seq, table_name
