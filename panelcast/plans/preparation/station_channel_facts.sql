WITH sales AS (
    SELECT DISTINCT sale_month, '玄京' AS city, district, hospital, left(atc4, 4) AS atc3, molecule,
        repeat('0', 7 - length(packcode)) || packcode AS packid, price, amount
    FROM raw_feed
    WHERE feed IN ('main', 'venous') AND province = '玄京市'
        AND sale_year BETWEEN 2018 AND 2020 AND hospital LIKE '%服务站%'
),
recoded AS (SELECT * REPLACE (($recoded_pack) AS packid) FROM sales)
SELECT 'CHS' AS channel, sale_month::VARCHAR AS sale_month, city AS province, city, district,
    market, packid, 1 AS flag_sample,
    coalesce(sum(amount / nullif(price, 0)), 0) AS units, coalesce(sum(amount), 0) AS amount
FROM recoded JOIN ($market_definitions) USING (atc3, molecule)
GROUP BY ALL
