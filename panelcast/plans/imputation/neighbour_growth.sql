-- Growth from the donors in `neighbours`, which the including statement defines.
WITH weighted AS MATERIALIZED (
    SELECT n.facility, packid, sale_month, sum(weight * amount) AS amount
    FROM neighbours n JOIN ($pack_sales) s ON s.facility = n.donor
    GROUP BY ALL
)
SELECT b.facility, b.packid, b.sale_month, b.amount AS base_amount,
    coalesce(l.amount, 0) AS next_amount, next_amount / base_amount AS growth
FROM weighted b
LEFT JOIN weighted l ON l.facility = b.facility AND l.packid IS NOT DISTINCT FROM b.packid
    AND l.sale_month::INT = b.sale_month::INT + 100
WHERE b.sale_month BETWEEN '201701' AND '201912'
