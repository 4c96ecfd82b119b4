WITH report AS MATERIALIZED (
    SELECT * EXCLUDE (awarded) FROM ($final_report)
),
periods AS (
    SELECT * EXCLUDE (sale_quarter, mat_label), 'QTR' AS period_type, sale_quarter AS period_label
    FROM report
    UNION ALL
    SELECT * EXCLUDE (sale_quarter, mat_label), 'MAT', '20' || mat_label[4:] FROM report
    WHERE mat_label IS NOT NULL
),
sums AS (
    SELECT * REPLACE (
        sum(amount) AS amount, sum(units) AS units, sum(dosage_units) AS dosage_units,
        sum(amount_raw) AS amount_raw, sum(units_raw) AS units_raw,
        sum(dosage_units_raw) AS dosage_units_raw)
    FROM periods
    GROUP BY ALL
),
known AS (
    SELECT packid, arg_min(product_cn, row_no) AS known_name, arg_min(route, row_no) AS known_route
    FROM pack_master
    WHERE edition = 2
    GROUP BY packid
),
deliveries AS MATERIALIZED (
    SELECT * REPLACE (
            coalesce(product_cn, known_name) AS product_cn, coalesce(route, known_route) AS route),
        row_number() OVER () AS row_no, 0 AS delivery_id, packid AS packcode
    FROM sums LEFT JOIN known USING (packid)
)
SELECT d.channel, city_en, d.city, period_type, d.period_label[:4] AS report_year,
    d.period_label[5:] AS report_quarter, d.period_label, atc3, atc4, c.market, category1,
    coalesce(c.category2, if(c.market IN ('HTN', 'Venous Disease'), category1, NULL)) AS category2,
    d.molecule, brand, a.product, product_cn, d.packid, pack_desc, pack_form, strength, pack_size,
    d.route, d.corp, corp_cn, maker_type, round_label, a.awarded, origin, d.amount AS value_lc,
    d.units, d.dosage_units AS counting_units, amount_raw, units_raw, dosage_units_raw
FROM deliveries d
JOIN ($adjust_delivery) a USING (row_no)
JOIN ($merge_delivery_categories) c USING (row_no)
JOIN ($label_award_rounds) l USING (row_no)
