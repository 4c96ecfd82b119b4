-- Audit growth without any rows, for imputations that rely on donors alone.
SELECT '' AS packid, '' AS sale_quarter, 0e0 AS base_amount, 0e0 AS next_amount, 0e0 AS growth
WHERE false
