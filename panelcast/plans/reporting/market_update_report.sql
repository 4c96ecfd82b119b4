WITH unformatted AS (
    SELECT 'CHC' AS channel, * REPLACE (units / 2 AS units, amount / 2 AS amount)
    FROM ($impute_with_audit_growth)
    WHERE market = 'Venous Disease' AND units > 0 AND amount > 0
),
candidates AS ($formatted_sales)
SELECT * FROM ($client_rows)
