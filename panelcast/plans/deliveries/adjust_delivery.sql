WITH awards AS MATERIALIZED ($award_dimension)
SELECT row_no, delivery_id, channel, city, period_label,
    if(market = 'Diabetes', 'OAD', market) AS market, packid, molecule,
    if(product LIKE '%J1J', replace(product, 'J1J', 'JJJ'), product) AS product, brand,
    (SELECT min('4+7分子') FROM awards a WHERE a.molecule = d.molecule) AS in_procurement,
    (SELECT min('中标产品') FROM awards a
        WHERE a.city = d.city AND a.molecule = d.molecule AND a.packid = d.packid) AS awarded,
    amount, units, dosage_units
FROM ($identified_deliveries) d
WHERE atc3 = 'A10S' OR route <> '注射用药'
