-- The rows of `unformatted`, which the including statement defines, as report rows.
WITH sums AS (
    SELECT channel, sale_quarter, province, city, market, packid,
        sum(amount) AS money, sum(units) AS quantity
    FROM unformatted
    GROUP BY ALL
),
figures AS (
    SELECT *,
        round_even(round(money * factor * 100, 4), 0) / 100 AS amount,
        round_even(round(quantity * factor, 6), 0) AS units,
        units * pack_size AS dosage_units,
        round_even(round(money * 100, 4), 0) / 100 AS amount_raw,
        round_even(round(quantity, 6), 0) AS units_raw,
        units_raw * pack_size AS dosage_units_raw
    FROM ($described_sales)
)
SELECT $report_columns FROM figures
