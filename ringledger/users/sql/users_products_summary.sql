-- uses: users_with_products
SELECT * FROM (
    SELECT sex, avg(age) AS age, avg(income) FILTER (NOT isnan(income)) AS income
    FROM users_with_products WHERE sex <> '' GROUP BY sex
)
WHERE age IS NOT NULL OR income IS NOT NULL
