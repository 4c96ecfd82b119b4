WITH earliest AS (SELECT city, molecule, min(sheet) AS sheet FROM ($award_dimension) GROUP BY ALL)
SELECT row_no, delivery_id, city, period_label, packcode, molecule, route,
    CASE
        WHEN molecule = 'TAVOMEZINE'
            THEN MAP {'口服固体长效': '第二批', '口服固体': '第三批'}[route]
        WHEN sheet = 2 AND city = 'National' THEN '4+7'
        ELSE ['4+7', '扩围', '第二批', '第三批'][sheet]
    END AS round_label,
    amount
FROM deliveries LEFT JOIN earliest USING (city, molecule)
