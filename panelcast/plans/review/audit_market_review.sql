WITH sums AS (
    SELECT packid, upper(split_part(cell, '_', 2)) AS sale_quarter, atc3, molecule, product,
        pack_desc, corp, sum(figure) FILTER (cell LIKE 'units%') AS units,
        sum(figure) FILTER (cell LIKE 'amount%') AS amount
    FROM pack_audit UNPIVOT (figure FOR cell IN (COLUMNS('(units|amount)_.*')))
    GROUP BY ALL
)
SELECT packid, sale_quarter, atc3, market, molecule, product, pack_desc, corp, units, amount
FROM sums JOIN ($market_definitions) USING (atc3, molecule)
WHERE sale_quarter BETWEEN '2018Q1' AND '2020Q3' AND units > 0 AND amount > 0
    AND (atc3 <> 'V03B' OR product IN (SELECT product FROM market_defs WHERE market IS NOT NULL))
