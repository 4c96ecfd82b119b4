-- The classes on each pack's first audit row.
SELECT DISTINCT ON (packid) packid, atc3, atc4, molecule FROM pack_audit ORDER BY row_no
