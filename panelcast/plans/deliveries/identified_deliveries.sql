-- Delivered rows with their pack id, their brand and the standard name of their market.
SELECT *, repeat('0', 7 - length(packcode)) || packcode AS packid,
    trim(left(product, -3), ' ') AS brand,
    if(market = 'OAD', 'Diabetes', market) AS standard_market
FROM deliveries
