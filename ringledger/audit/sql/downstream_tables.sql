WITH RECURSIVE steps AS (
    SELECT DISTINCT table_name, mart_name FROM job_configs WHERE table_name IS NOT NULL AND mart_name IS NOT NULL
), walks(source_table, downstream_table, hops) AS (
    SELECT table_name, mart_name, 1 FROM steps
    UNION
    SELECT source_table, mart_name, hops + 1
    FROM walks JOIN steps ON table_name = downstream_table
    WHERE hops < (SELECT count(*) FROM steps)
)
SELECT source_table, downstream_table, min(hops) AS hops FROM walks GROUP BY ALL
