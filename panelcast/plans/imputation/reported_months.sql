-- Every facility and month with what was sold, and whether gap filling may see it.
WITH sold AS MATERIALIZED (FROM ($monthly_sales) WHERE sale_month BETWEEN '201701' AND '202009'),
facilities AS (
    SELECT facility, row_number() OVER (ORDER BY facility) - 1 AS number FROM sold GROUP BY facility
),
months AS (
    SELECT (201701 + n // 12 * 100 + n % 12)::VARCHAR AS sale_month, n // 3 AS quarter
    FROM range(45) t(n)
)
SELECT facility, sale_month,
    CASE WHEN amount IS NULL THEN 'missing' WHEN (number + quarter) % 10 = 0 THEN 'held_out'
        ELSE 'observed' END AS status,
    amount AS actual_amount
FROM facilities CROSS JOIN months LEFT JOIN sold USING (facility, sale_month)
