WITH known AS (
    SELECT packid, any_value(product_cn ORDER BY row_no) AS known_name,
        any_value(route ORDER BY row_no) AS known_route
    FROM pack_master
    WHERE edition = 2
    GROUP BY packid
)
SELECT row_no, delivery_id, packid, product, brand,
    coalesce(d.product_cn, known_name) AS product_cn, coalesce(d.route, known_route) AS route,
    (d.product_cn IS NULL AND known_name IS NOT NULL)::INT
        + (d.route IS NULL AND known_route IS NOT NULL)::INT AS n_filled,
    amount
FROM ($identified_deliveries) d LEFT JOIN known USING (packid)
WHERE market = 'Venous Disease'
