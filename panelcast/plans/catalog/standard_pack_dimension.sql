WITH stacked AS (
    SELECT *, row_number() OVER (ORDER BY source, row_no) AS n
    FROM (
        SELECT 1 AS source, * FROM pack_audit
        UNION ALL BY NAME
        SELECT 2 AS source, * REPLACE (replace(packid, '禁用', '') AS packid)
        FROM pack_master WHERE edition = 1
    )
),
named AS (
    SELECT packid, n, corp, mnf_type, atc3, atc4,
        arg_min(atc3_cn, n) OVER (PARTITION BY atc3) AS atc3_cn,
        molecule, arg_min(molecule_cn, n) OVER (PARTITION BY molecule) AS molecule_cn,
        product, arg_min(product_cn, n) OVER (PARTITION BY product) AS product_cn,
        pack_desc, route
    FROM stacked
)
SELECT packid, arg_min(COLUMNS(* EXCLUDE (packid, n)), n) FROM named GROUP BY packid
