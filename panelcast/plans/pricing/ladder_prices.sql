-- The rows of `unpriced`, which the including statement defines, with their first price level.
WITH wanted AS MATERIALIZED (FROM unpriced),
rungs AS (
    SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS rung
    FROM (SELECT DISTINCT packid, sale_quarter, province, city FROM wanted)
),
best AS (
    SELECT r.packid, r.sale_quarter, r.province, r.city,
        min(rung) AS price_level, arg_min(price, rung) AS price
    FROM rungs r
    JOIN ($price_levels) p ON p.price_level = rung AND p.packid IS NOT DISTINCT FROM r.packid
        AND p.period_label = if(rung % 2 = 1, r.sale_quarter, r.sale_quarter[:4])
        AND p.province IS NOT DISTINCT FROM if(rung <= 4, r.province, NULL)
        AND p.city IS NOT DISTINCT FROM if(rung <= 2, r.city, NULL)
    GROUP BY ALL
)
SELECT w.*, price_level, price
FROM wanted w
LEFT JOIN best b ON b.packid IS NOT DISTINCT FROM w.packid AND b.sale_quarter = w.sale_quarter
    AND b.province IS NOT DISTINCT FROM w.province AND b.city IS NOT DISTINCT FROM w.city
