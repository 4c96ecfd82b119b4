WITH whole_panel AS MATERIALIZED ($complete_panel),
unformatted AS MATERIALIZED ($project_and_price),
monthly AS (
    SELECT 'observed' AS stage, sale_month, market, amount FROM whole_panel WHERE flag = 0
    UNION ALL SELECT 'completed', sale_month, market, amount FROM whole_panel
    UNION ALL SELECT 'sample', sale_month, market, amount
        FROM (WITH panel_facts AS (FROM whole_panel) FROM ($project_sample))
    UNION ALL SELECT 'nation', sale_month, market, amount
        FROM (WITH panel_facts AS (FROM whole_panel) FROM ($project_nation))
    UNION ALL SELECT channel, sale_month, market, amount FROM unformatted
),
quarterly AS (
    SELECT stage, sale_month[:4] || 'Q' || (sale_month[5:]::INT + 2) // 3 AS sale_quarter, market,
        amount
    FROM monthly
    UNION ALL SELECT 'split', sale_quarter, market, amount
        FROM ($formatted_sales) WHERE channel = 'CHC'
    UNION ALL SELECT 'reported', sale_quarter, market, amount
        FROM ($final_report) WHERE province = 'National'
)
SELECT sale_quarter, market,
    sum(if(stage = 'observed', amount, 0)) AS observed_amount,
    sum(if(stage = 'completed', amount, 0)) AS completed_amount,
    sum(if(stage = 'sample', amount, 0)) AS sample_amount,
    sum(if(stage = 'nation', amount, 0)) AS nation_amount,
    sum(if(stage = 'CHC', amount, 0)) AS priced_amount,
    sum(if(stage = 'CHS', amount, 0)) AS station_amount,
    sum(if(stage = 'split', amount, 0)) AS split_amount,
    sum(if(stage = 'reported', amount, 0)) AS reported_amount
FROM quarterly
GROUP BY ALL
