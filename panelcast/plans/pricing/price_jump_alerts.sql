WITH prices AS (
    SELECT province, city, market, packid, sale_quarter, sum(amount) / sum(units) AS price,
        sum(amount) AS amount
    FROM panel_facts
    GROUP BY ALL
)
SELECT province, city, market, packid, sale_quarter,
    lag(sale_quarter) OVER series AS previous_quarter, price,
    lag(price) OVER series AS previous_price, price / previous_price AS price_ratio, amount
FROM prices
WINDOW series AS (PARTITION BY province, city, market, packid ORDER BY sale_quarter)
QUALIFY round(price_ratio, 6) NOT BETWEEN 0.8 AND 1.25
