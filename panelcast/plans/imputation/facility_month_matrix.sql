WITH members AS (
    SELECT facility, min(province) AS province FROM panel_facts
    WHERE sale_month BETWEEN '201801' AND '202009'
    GROUP BY ALL
),
calendar AS (
    SELECT *, (201801 + n // 12 * 100 + n % 12)::VARCHAR AS sale_month
    FROM (SELECT *, unnest(range(33)) AS n FROM members)
)
SELECT facility, province, list(coalesce(amount, 0) ORDER BY n) AS profile,
    count(amount)::INT AS n_months, sum(amount) AS total_amount
FROM calendar LEFT JOIN ($monthly_sales) USING (facility, sale_month)
GROUP BY ALL
