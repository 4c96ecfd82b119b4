WITH records AS (
    SELECT replace(packid, '禁用', '') AS id, edition, bool_and(packid LIKE '%禁用%') AS disabled,
        arg_min(
            COLUMNS(['corp', 'molecule', 'product', 'product_cn', 'pack_desc', 'route']), row_no)
    FROM pack_master
    GROUP BY id, edition
),
merged AS (
    SELECT id, list(edition ORDER BY edition) AS editions,
        arg_max(COLUMNS(* EXCLUDE (id, edition)), edition)
    FROM records
    GROUP BY id
)
SELECT m.id AS packid, m.corp, m.molecule, m.product, m.product_cn, m.pack_desc, m.route,
    CASE
        WHEN editions = [2] THEN 'added'
        WHEN editions = [1] THEN 'retained'
        WHEN [m.corp, m.molecule, m.product, m.product_cn, m.pack_desc, m.route] IS DISTINCT FROM
            [o.corp, o.molecule, o.product, o.product_cn, o.pack_desc, o.route] THEN 'changed'
        ELSE 'same'
    END AS change_kind,
    m.disabled
FROM merged m LEFT JOIN records o ON o.id = m.id AND o.edition = 1
