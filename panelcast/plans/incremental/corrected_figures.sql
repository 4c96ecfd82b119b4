-- The figures rebuilt from `corrected`, which the including statement defines, and the old amounts.
SELECT now.*, earlier.amount AS previous_amount
FROM (WITH panel_facts AS (FROM corrected) FROM ($panel_figures)) now
LEFT JOIN ($panel_figures) earlier
    ON (now.price_level, now.period_label, now.province, now.city, now.market, now.packid)
    IS NOT DISTINCT FROM (earlier.price_level, earlier.period_label, earlier.province, earlier.city,
        earlier.market, earlier.packid)
