WITH slices AS (
    SELECT channel, city, standard_market AS market, period_label, delivery_id,
        round(coalesce(sum(amount), 0), 6) AS amount
    FROM ($identified_deliveries)
    GROUP BY ALL
)
SELECT *, lag(delivery_id) OVER history AS previous_delivery_id,
    lag(amount) OVER history AS previous_amount,
    amount / nullif(previous_amount, 0) AS revision_ratio
FROM slices
WINDOW history AS (PARTITION BY channel, city, market, period_label ORDER BY delivery_id)
