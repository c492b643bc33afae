-- uses: table_run_log
SELECT a.process_key, a.id_table, a.date_start, a.date_end, count(*) AS other_writers
FROM table_run_log a
JOIN table_run_log b
  ON a.id_table = b.id_table AND a.process_key <> b.process_key
 AND a.date_start < b.date_end AND b.date_start < a.date_end
WHERE a.date_start < a.date_end AND b.date_start < b.date_end
GROUP BY ALL
