WITH runs AS (
    SELECT process_key, min(id_script) AS id_script, count(DISTINCT seq) AS events, count(*) AS deliveries,
           count(DISTINCT seq) FILTER (type_log = 'script' AND status = 1) AS starts,
           count(DISTINCT seq) FILTER (type_log = 'script' AND status IN (2, 3)) AS endings,
           min(event_time) FILTER (type_log = 'script' AND status = 1) AS first_start,
           min(event_time) FILTER (status IN (2, 3)) AS first_ending,
           ifnull(max(event_time) < TIMESTAMP '2022-01-31 00:10', true) AS silent
    FROM run_events WHERE process_key IS NOT NULL GROUP BY process_key
), writes AS (
    SELECT process_key, count(DISTINCT seq) FILTER (status = 1) AS opened,
           count(DISTINCT seq) FILTER (status IN (2, 3)) AS closed
    FROM run_events WHERE type_log = 'table' GROUP BY process_key, table_name
)
SELECT process_key, id_script, events, concat_ws(',',
           CASE WHEN starts = 0 THEN 'no_start' WHEN starts > 1 THEN 'several_starts' END,
           CASE WHEN endings = 0 AND silent THEN 'no_end' WHEN endings > 1 THEN 'several_endings' END,
           if(first_ending < first_start, 'ends_before_start', NULL),
           if(deliveries > events, 'repeated_event', NULL),
           if(process_key IN (SELECT process_key FROM writes WHERE opened = 0 AND closed > 0), 'write_not_started', NULL),
           if(process_key IN (SELECT process_key FROM writes WHERE opened > closed) AND (endings > 0 OR silent),
              'write_left_open', NULL),
           if(process_key IN (SELECT process_key FROM writes WHERE closed > 1 AND closed > opened),
              'write_ended_again', NULL)) AS findings
FROM runs
WHERE findings <> ''
