-- uses: script_run_log
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY id_script ORDER BY date_start NULLS LAST, process_key)
            - row_number() OVER (PARTITION BY id_script, id_status_process ORDER BY date_start NULLS LAST, process_key)
              AS island
    FROM script_run_log
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY id_script, id_status_process, island) AS streak FROM placed
)
SELECT id_script, script_name, count(*) AS runs,
       count(*) FILTER (id_status_process = 3) AS finished,
       count(*) FILTER (id_status_process = 2) AS failed,
       count(*) FILTER (id_status_process = 1) AS still_open,
       avg((epoch_us(date_end) - epoch_us(date_start)) / 1e6)
           FILTER (id_status_process = 3 AND date_end >= date_start) AS mean_seconds,
       max(date_end) FILTER (id_status_process = 3) AS last_success,
       max(if(id_status_process = 2, streak, 0)) AS longest_failure_streak
FROM sized LEFT JOIN scripts_info ON id = id_script
GROUP BY id_script, script_name
