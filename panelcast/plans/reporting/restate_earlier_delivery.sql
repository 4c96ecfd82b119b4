WITH sums AS (
    SELECT delivery_id, channel, sale_quarter, province, city, market, packid,
        round_even(round(sum(amount) * 100, 4), 0) / 100 AS amount,
        round_even(round(sum(units), 6), 0) AS units
    FROM ($delivered_quarters)
    WHERE province = '沧浦'
    GROUP BY ALL
),
figures AS (
    SELECT *, units * pack_size AS dosage_units, amount / factor AS amount_raw,
        units / factor AS units_raw, dosage_units / factor AS dosage_units_raw
    FROM ($described_sales)
)
SELECT delivery_id, $report_columns
FROM figures
WHERE amount > 0 AND units > 0 AND dosage_units > 0
