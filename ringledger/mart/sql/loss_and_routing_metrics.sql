-- uses: mart_report
SELECT * FROM mart_report WHERE metric_order BETWEEN 13 AND 22
