-- The rows of `candidates`, which the including statement defines, with their hand-set prices.
WITH winners AS (
    FROM price_overrides
    QUALIFY row_no = min(row_no) OVER (
        PARTITION BY channel, city, market, molecule, product, packid)
),
cells AS (FROM winners UNPIVOT INCLUDE NULLS (price FOR cell IN (COLUMNS('price_.*'))))
SELECT c.*, cell IS NOT NULL AS overridden, price
FROM candidates c
LEFT JOIN cells o ON upper(cell[7:]) = c.sale_quarter AND o.channel = c.channel AND o.city = c.city
    AND o.market = c.market AND o.packid = c.packid
    AND o.molecule IS NOT DISTINCT FROM c.molecule AND o.product IS NOT DISTINCT FROM c.product
