WITH unpriced AS ($delivered_quarters)
SELECT row_no, packid, period_label, province, city, price_level, price, amount,
    amount / price AS units
FROM ($ladder_prices)
