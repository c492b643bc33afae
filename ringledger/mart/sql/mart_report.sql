-- uses: mart_rows
SELECT dt_h::DATE::TIMESTAMP AS dt_d, strftime(dt_h, '%H') AS dt_n_h, * EXCLUDE (dt_h) FROM mart_rows
