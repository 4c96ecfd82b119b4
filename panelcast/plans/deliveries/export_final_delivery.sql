SELECT row_no, delivery_id, channel, city, period_type, period[:4] AS report_year,
    period[5:6] AS report_quarter, period AS period_label, atc3, market, class2 AS category1,
    if(class3 IS NULL AND market IN ('HTN', 'Venous Disease'), class2, class3) AS category2,
    molecule, brand, product, product_cn, packcode, pack_desc, route, corp,
    amount AS value_lc, units, dosage_units AS counting_units
FROM (SELECT *, replace(period_label, 'MAT', '') AS period FROM ($identified_deliveries))
