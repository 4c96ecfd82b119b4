WITH labelled AS (
    SELECT *, if(standard_market = 'Diabetes', class2, class3) AS finer
    FROM ($identified_deliveries)
)
SELECT row_no, delivery_id, channel, city, period_label, packcode, standard_market AS market,
    CASE standard_market
        WHEN 'Venous Disease' THEN class2
        WHEN 'Diabetes' THEN 'OAD&GLP-1'
        ELSE coalesce(MAP {
            'ANTI-HTN': 'Others', 'DIURETICS': 'DU', 'RAASi Plain': 'RAASi PLAIN', 'NITRITES': 'LAN'
        }[class2], class2)
    END AS category1,
    CASE
        WHEN standard_market <> 'Venous Disease' THEN coalesce(MAP {
            'A+C FDC': 'A+C', 'A+D FDC': 'A+D', 'ACEi PLAIN': 'ACEI', 'ARB PLAIN': 'ARB',
            'AG Is': 'AGI', 'BIGUANIDE': 'MET', 'DPP-IV': 'DPP-4', 'GLITAZONE': 'TZD',
            'METAGLINIDE': 'GLINIDE', 'SULPHONYLUREA': 'SU'
        }[finer], finer)
        WHEN class2 = 'TCM' THEN MAP {'口服固体': 'TCM Oral', '外用制剂': 'TCM Topical'}[route]
    END AS category2,
    corp,
    (SELECT any_value(corp_cn ORDER BY m.row_no) FROM pack_master m WHERE m.corp = l.corp)
        AS corp_cn,
    amount, units
FROM labelled l
