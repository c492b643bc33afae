WITH starts AS (
    SELECT * FROM run_events WHERE type_log = 'script' AND status = 1 AND process_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY process_key ORDER BY seq) = 1
), updates AS (
    SELECT * FROM run_events WHERE type_log = 'script' AND status IN (2, 3)
    QUALIFY row_number() OVER (PARTITION BY process_key ORDER BY seq DESC) = 1
)
SELECT process_key, s.id_script, s.event_time AS date_start, u.event_time AS date_end,
       ifnull(u.status, 1) AS id_status_process
FROM starts s LEFT JOIN updates u USING (process_key)
