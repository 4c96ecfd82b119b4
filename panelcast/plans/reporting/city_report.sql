WITH unformatted AS (SELECT 'CHC' AS channel, * FROM panel_facts)
SELECT * EXCLUDE (mat_label) FROM ($formatted_sales)
