-- The price levels and the city figures of the panel, in one table.
SELECT 'price' AS figure, price_level, period_label, province, city, NULL AS market, packid, units,
    amount, price
FROM ($price_levels)
UNION ALL
SELECT 'city', NULL, sale_quarter, province, city, market, packid, units, amount, NULL
FROM ($city_report)
