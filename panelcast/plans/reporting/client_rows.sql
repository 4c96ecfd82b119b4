-- The report rows in `candidates`, which the including statement defines, as the client gets them.
WITH repriced AS (
    SELECT * REPLACE (
        if(overridden, amount / nullif(price, 0), units) AS units,
        if(overridden, amount / nullif(price, 0) * pack_size, dosage_units) AS dosage_units,
        if(overridden, amount_raw / nullif(price, 0), units_raw) AS units_raw,
        if(overridden, amount_raw / nullif(price, 0) * pack_size, dosage_units_raw)
            AS dosage_units_raw)
    FROM ($override_prices)
),
rounded AS (
    SELECT * REPLACE (
        round_even(round(units, 6), 0) AS units,
        round_even(round(dosage_units, 6), 0) AS dosage_units,
        round_even(round(units_raw, 6), 0) AS units_raw,
        round_even(round(dosage_units_raw, 6), 0) AS dosage_units_raw)
    FROM repriced
)
SELECT $report_columns
FROM rounded
WHERE amount > 0 AND units > 0 AND dosage_units > 0
    AND city IN ('National', '玄京', '沧浦', '霁州', '樾宁')
    AND (atc3 <> 'V03B' OR product IN (SELECT product FROM market_defs WHERE market IS NOT NULL))
