WITH lines AS (
    SELECT *, first(line_no) OVER sale AS original, first(feed) OVER sale AS original_feed,
        first(price) OVER sale AS original_price
    FROM raw_feed
    WINDOW sale AS (
        PARTITION BY sale_month, province, city, district, hospital, atc4, molecule, volume,
            amount, repeat('0', 7 - length(packcode)) || packcode
        ORDER BY line_no)
)
SELECT sale_quarter, original_feed, feed AS repeat_feed, count(*) AS n_repeats,
    count(DISTINCT original) AS n_sales,
    count(*) FILTER (price IS DISTINCT FROM original_price) AS n_other_price,
    coalesce(sum(amount), 0) AS repeated_amount
FROM lines
WHERE line_no <> original
GROUP BY ALL
