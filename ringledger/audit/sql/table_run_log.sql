-- uses: unique_tables
WITH writes AS (
    SELECT * FROM run_events JOIN unique_tables USING (table_name)
    WHERE type_log = 'table' AND process_key IS NOT NULL
), starts AS (
    SELECT * FROM writes WHERE status = 1
    QUALIFY row_number() OVER (PARTITION BY process_key, id_table ORDER BY seq) = 1
), updates AS (
    SELECT * FROM writes WHERE status IN (2, 3)
    QUALIFY row_number() OVER (PARTITION BY process_key, id_table ORDER BY seq DESC) = 1
)
SELECT process_key, id_table, s.event_time AS date_start, u.event_time AS date_end,
       ifnull(u.status, 1) AS id_status_process
FROM starts s LEFT JOIN updates u USING (process_key, id_table)
