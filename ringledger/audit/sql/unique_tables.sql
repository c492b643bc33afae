-- The table names that are registered exactly once.
SELECT table_name, min(id) AS id_table FROM tables_info GROUP BY table_name HAVING count(*) = 1
