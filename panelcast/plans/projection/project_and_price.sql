WITH completed AS MATERIALIZED ($complete_panel)
FROM (
    WITH panel_facts AS (FROM completed),
    channels AS (
        SELECT 'CHC' AS channel, * REPLACE (amount * if(province = '沧浦', 0.5, 1) AS amount)
        FROM ($project_nation)
        WHERE province IS NOT NULL
        UNION ALL BY NAME FROM ($station_channel_facts)
    ),
    unpriced AS (
        SELECT *, sale_month[:4] || 'Q' || (sale_month[5:]::INT + 2) // 3 AS sale_quarter
        FROM channels
    )
    SELECT channel, sale_month[:4] AS sale_year, sale_quarter, sale_month, province, city, district,
        market, packid, flag_sample, amount / price AS units, amount, price
    FROM ($ladder_prices)
    WHERE price IS NOT NULL AND amount > 0
)
