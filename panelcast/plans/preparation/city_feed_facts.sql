WITH sales AS (
    SELECT * EXCLUDE (province, city, district) FROM ($standardized_feed)
    WHERE feed = 'city'
    QUALIFY line_no = min(line_no) OVER (
        PARTITION BY sale_month, hospital, atc3, molecule, packid, price, units, amount)
)
SELECT line_no, facility, sale_year::VARCHAR AS sale_year, sale_quarter,
    sale_month::VARCHAR AS sale_month, province, city, district, market,
    ($renumbered_pack) AS packid, units, amount
FROM sales
JOIN ($market_definitions) USING (atc3, molecule)
JOIN ($facility_name_map) USING (hospital)
WHERE province = '炎岭' AND city = '焰州' AND units > 0 AND amount > 0
