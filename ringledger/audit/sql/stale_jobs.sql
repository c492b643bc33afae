SELECT DISTINCT s.id AS id_script, s.script_name, t.table_name, t.day_count
FROM scripts_and_tables link
JOIN scripts_info s ON link.id_script = s.id
JOIN tables_info t ON link.id_table = t.id
WHERE s.last_date_run < t.last_date_update
