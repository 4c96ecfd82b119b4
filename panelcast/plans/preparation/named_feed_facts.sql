WITH sales AS (
    SELECT * FROM ($standardized_feed)
    WHERE feed <> 'city'
    QUALIFY line_no = min(line_no) OVER (PARTITION BY
        sale_month, province, city, district, hospital, atc3, molecule, packid, units, amount)
)
SELECT line_no, facility, sale_year::VARCHAR AS sale_year, sale_quarter,
    sale_month::VARCHAR AS sale_month, s.province, s.city, s.district, market,
    ($renumbered_pack) AS packid, units, amount
FROM sales s
JOIN ($market_definitions) USING (atc3, molecule)
JOIN ($facility_name_map) m ON s.hospital = m.hospital
    AND s.province IS NOT DISTINCT FROM m.province
    AND s.city IS NOT DISTINCT FROM m.city
    AND s.district IS NOT DISTINCT FROM m.district
WHERE units > 0 AND amount > 0
