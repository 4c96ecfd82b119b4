-- The rows of `uncleaned`, which the including statement defines, with their raw_growth cleaned.
WITH filled AS MATERIALIZED (
    SELECT *, least(coalesce(raw_growth, 1), 3) AS capped_growth FROM uncleaned
),
limits AS (
    SELECT sale_year, quantile_cont(capped_growth, [0.25, 0.75, 0.9]) AS q FROM filled GROUP BY ALL
),
centres AS (
    SELECT sale_year, avg(capped_growth) AS centre
    FROM filled JOIN limits USING (sale_year)
    WHERE capped_growth BETWEEN q[1] - 1e-9 AND q[2] + 1e-9
    GROUP BY ALL
)
SELECT filled.*, capped_growth > q[3] + 1e-9 AND centre IS NOT NULL AS replaced,
    if(replaced, centre, capped_growth) AS growth
FROM filled JOIN limits USING (sale_year) LEFT JOIN centres USING (sale_year)
