WITH quarters AS (
    SELECT packid, upper(cell[8:]) AS sale_quarter, coalesce(sum(amount), 0) AS amount
    FROM pack_audit UNPIVOT INCLUDE NULLS (amount FOR cell IN (COLUMNS('amount_.*')))
    GROUP BY ALL
)
SELECT b.packid, b.sale_quarter, b.amount AS base_amount, l.amount AS next_amount,
    l.amount / nullif(b.amount, 0) AS growth
FROM quarters b
JOIN quarters l ON l.packid = b.packid
    AND l.sale_quarter = (b.sale_quarter[:4]::INT + 1) || b.sale_quarter[5:]
WHERE b.sale_quarter BETWEEN '2017Q1' AND '2019Q3'
