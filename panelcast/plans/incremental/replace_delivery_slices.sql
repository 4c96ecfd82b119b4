WITH newest AS (
    FROM ($identified_deliveries)
    QUALIFY delivery_id = max(delivery_id) OVER (
        PARTITION BY channel, city, standard_market, period_label)
)
SELECT channel, city, standard_market AS market, period_label, packid, delivery_id,
    coalesce(sum(amount), 0) AS amount, coalesce(sum(units), 0) AS units, count(*) AS n_rows
FROM newest
GROUP BY ALL
