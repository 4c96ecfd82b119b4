WITH reported AS (
    SELECT DISTINCT facility, province, sale_month FROM panel_facts
    WHERE sale_month BETWEEN '201701' AND '202009'
),
members AS (SELECT facility, min(province) AS province FROM reported GROUP BY ALL),
calendar AS (
    SELECT *, (201701 + n // 12 * 100 + n % 12)::VARCHAR AS sale_month
    FROM (SELECT *, unnest(range(45)) AS n FROM members)
),
silent AS (
    SELECT *, n - row_number() OVER (PARTITION BY facility ORDER BY n) AS run
    FROM calendar ANTI JOIN reported USING (facility, sale_month)
)
SELECT facility, province, min(sale_month) AS gap_start, max(sale_month) AS gap_end,
    count(*)::INT AS n_months,
    CASE WHEN min(n) = 0 THEN 'late_start' WHEN max(n) = 44 THEN 'stopped' ELSE 'pause' END
        AS gap_kind
FROM silent
GROUP BY facility, province, run
