WITH candidates AS (SELECT *, $pack_parts FROM ($delivered_quarters)),
repriced AS (
    SELECT *, if(overridden, amount / nullif(price, 0), units) AS packs,
        if(overridden, packs * pack_size, dosage_units) AS doses
    FROM ($override_prices)
),
rounded AS (
    SELECT row_no, packid, period_label, overridden, price, amount,
        round_even(round(packs, 6), 0) AS units, round_even(round(doses, 6), 0) AS dosage_units
    FROM repriced
)
SELECT * FROM rounded WHERE amount > 0 AND units > 0 AND dosage_units > 0
