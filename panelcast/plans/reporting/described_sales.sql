-- The rows of `sums`, which the including statement defines, with all descriptive columns.
WITH awards AS MATERIALIZED ($award_dimension),
packs AS (SELECT *, $pack_parts FROM ($standard_pack_dimension)),
cities AS (SELECT city, any_value(city_en ORDER BY row_no) AS city_en FROM city_list GROUP BY ALL)
SELECT *, $class_labels, $market_factor AS factor,
    MAP {true: '仿制', false: '原研'}[mnf_type = 'L'] AS origin,
    MAP {true: 'Local', false: 'MNC'}[mnf_type = 'L'] AS maker_type,
    CASE WHEN sale_quarter BETWEEN '2019Q4' AND '2020Q3' THEN 'MAT20Q3'
        WHEN sale_quarter BETWEEN '2018Q4' AND '2019Q3' THEN 'MAT19Q3' END AS mat_label
FROM sums
LEFT JOIN packs USING (packid)
LEFT JOIN cities USING (city)
LEFT JOIN (SELECT DISTINCT molecule, '4+7分子' AS in_procurement FROM awards) USING (molecule)
LEFT JOIN (SELECT DISTINCT city, molecule, packid, '中标产品' AS awarded FROM awards)
    USING (city, molecule, packid)
