WITH quarters AS (
    SELECT delivery_id, channel, city, market, molecule, product, packcode,
        'price_' || lower(sale_quarter) AS cell, sum(amount) AS amount,
        round_even(round(sum(amount) / nullif(sum(units), 0), 6), 0) AS price
    FROM ($delivered_quarters)
    GROUP BY ALL
),
totalled AS (
    SELECT * EXCLUDE (amount), coalesce(sum(amount) OVER (
        PARTITION BY delivery_id, channel, city, market, molecule, product, packcode), 0
    ) AS total_amount
    FROM quarters
)
SELECT * FROM totalled PIVOT (first(price) FOR cell IN (
    'price_2018q1', 'price_2018q2', 'price_2018q3', 'price_2018q4', 'price_2019q1', 'price_2019q2',
    'price_2019q3', 'price_2019q4', 'price_2020q1', 'price_2020q2', 'price_2020q3'))
