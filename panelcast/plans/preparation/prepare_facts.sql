WITH lines AS MATERIALIZED (
    SELECT 1 AS source, * FROM ($named_feed_facts)
    UNION ALL BY NAME SELECT 2 AS source, * FROM ($city_feed_facts)
    UNION ALL BY NAME SELECT 3 AS source, * FROM ($coded_feed_facts)
),
places AS (
    SELECT facility,
        any_value(province ORDER BY source, line_no, lines.district) AS province,
        any_value(city ORDER BY source, line_no, lines.district) AS city,
        any_value(district ORDER BY source, line_no, lines.district) AS district
    FROM lines
    GROUP BY facility
),
recoded AS (
    SELECT * EXCLUDE (province, city, district) REPLACE (($recoded_pack) AS packid) FROM lines
)
SELECT facility, sale_year, sale_quarter, sale_month, province, city, district, market, packid,
    sum(units) AS units, sum(amount) AS amount
FROM recoded JOIN places USING (facility)
GROUP BY ALL
