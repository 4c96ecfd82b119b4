WITH deliveries AS (
    SELECT * EXCLUDE (packid, sale_quarter), 0 AS delivery_id, packid AS packcode,
        'QTR' AS period_type, sale_quarter AS period_label
    FROM ($final_report)
)
SELECT * EXCLUDE (delivery_id) FROM ($price_check_matrix)
