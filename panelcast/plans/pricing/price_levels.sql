WITH spread AS (
    SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS price_level FROM panel_facts
)
SELECT price_level, packid, if(price_level % 2 = 1, sale_quarter, sale_year) AS period_label,
    if(price_level <= 4, province, NULL) AS province, if(price_level <= 2, city, NULL) AS city,
    sum(units) AS units, sum(amount) AS amount, sum(amount) / sum(units) AS price
FROM spread
GROUP BY ALL
