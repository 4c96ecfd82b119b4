WITH once AS (
    SELECT DISTINCT sale_month, facility, units, amount,
        repeat('0', 7 - length(packcode)) || packcode AS packid
    FROM coded_feed
    WHERE units > 0 AND amount > 0 AND facility <> '#N/A'
),
sales AS (
    SELECT * REPLACE (
            if(facility SIMILAR TO 'X000001[1-5]', 'F' || facility[2:], facility) AS facility),
        '沧浦' AS province, '沧浦' AS city, left(packid, 5) AS prodid,
        if(sale_month[5:6] SIMILAR TO '0[1-9]|1[0-2]',
            'Q' || (try_cast(sale_month[5:6] AS INT) + 2) // 3, '') AS quarter_part
    FROM once
),
products AS (SELECT DISTINCT left(packid, 5) AS prodid, atc3, molecule FROM pack_audit)
SELECT facility, sale_month[:4] AS sale_year, sale_month[:4] || quarter_part AS sale_quarter,
    sale_month, province, city, district, market, ($renumbered_pack) AS packid, units, amount
FROM sales
LEFT JOIN ($facility_geography) USING (facility, province, city)
JOIN products USING (prodid)
JOIN ($market_definitions) USING (atc3, molecule)
