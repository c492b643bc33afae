WITH cells AS (
    FROM (SELECT call_id, loaded_at, COLUMNS(* EXCLUDE (call_id, loaded_at))::VARCHAR FROM call_detail)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (call_id, loaded_at))))
), changed AS (
    SELECT column_name, epoch(max(loaded_at) - min(loaded_at)) / 3600 AS hours_taken
    FROM cells
    GROUP BY call_id, column_name
    HAVING arg_min_null(content, loaded_at) IS DISTINCT FROM arg_max_null(content, loaded_at)
)
SELECT column_name, count(*) AS calls, avg(hours_taken) AS mean_hours, max(hours_taken) AS longest_hours
FROM changed
GROUP BY column_name
