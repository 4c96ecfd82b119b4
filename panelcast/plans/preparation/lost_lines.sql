-- The distinct sales of all named feeds that lack nothing but a facility.
WITH placed AS (
    SELECT * REPLACE (if(feed = 'city', '炎岭', province) AS province,
        if(feed = 'city', '焰州', city) AS city, if(feed = 'city', NULL, district) AS district,
        if(feed = 'city', price, NULL) AS price)
    FROM ($standardized_feed)
),
sales AS (
    SELECT DISTINCT feed = 'city' AS in_city_feed, sale_month, province, city, district, hospital,
        atc3, molecule, packid, price, units, amount
    FROM placed SEMI JOIN ($market_definitions) USING (atc3, molecule)
    WHERE units > 0 AND amount > 0 AND hospital NOT LIKE '%服务站%'
)
FROM sales s
WHERE NOT EXISTS (
    FROM ($facility_name_map) m
    WHERE s.hospital = m.hospital AND s.province IS NOT DISTINCT FROM m.province
        AND s.city IS NOT DISTINCT FROM m.city
        AND (in_city_feed OR s.district IS NOT DISTINCT FROM m.district)
)
