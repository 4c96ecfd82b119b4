-- The markets of each class and molecule.
SELECT DISTINCT atc3, molecule, market
FROM market_defs
WHERE market IS NOT NULL AND atc3 NOT IN ('A10C', 'A10D')
