-- uses: service_grid
WITH carried AS (SELECT * REPLACE (dt_m + INTERVAL 1 MONTH AS dt_m) FROM service_grid)
SELECT * FROM (
    SELECT *, 'added' AS movement FROM (SELECT * FROM service_grid EXCEPT SELECT * FROM carried)
    UNION ALL
    SELECT *, 'dropped' FROM (SELECT * FROM carried EXCEPT SELECT * FROM service_grid)
)
WHERE dt_m IN (SELECT dt_m FROM service_grid) AND dt_m IN (SELECT dt_m FROM carried)
