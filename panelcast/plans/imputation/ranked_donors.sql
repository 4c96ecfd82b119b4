-- All donors of each target by scaled distance, by brute force. The including statement defines
-- roles (facility, is_target) and compared_months (first_month, last_month).
WITH sold AS MATERIALIZED (
    SELECT * FROM ($monthly_sales) JOIN roles USING (facility)
    WHERE sale_month BETWEEN (SELECT first_month FROM compared_months)
        AND (SELECT last_month FROM compared_months)
),
calendar AS (
    SELECT *, unnest((SELECT list(DISTINCT sale_month) FROM sold)) AS sale_month
    FROM (SELECT DISTINCT facility, is_target FROM sold)
),
grid AS MATERIALIZED (
    SELECT calendar.*, coalesce(amount, 0) AS amount
    FROM calendar LEFT JOIN sold USING (facility, is_target, sale_month)
),
spreads AS (
    SELECT sale_month, if(max(amount) - min(amount) > 1e-7, stddev_samp(amount), NULL) AS spread
    FROM grid WHERE NOT is_target GROUP BY ALL
),
distances AS (
    SELECT t.facility, d.facility AS donor,
        sqrt(coalesce(sum(pow((t.amount - d.amount) / spread, 2)), 0)) AS distance
    FROM grid t JOIN grid d USING (sale_month) JOIN spreads USING (sale_month)
    WHERE t.is_target AND NOT d.is_target
    GROUP BY ALL
)
SELECT facility,
    row_number() OVER (PARTITION BY facility ORDER BY round(distance, 9), donor)::INT AS knn_level,
    donor, distance
FROM distances
