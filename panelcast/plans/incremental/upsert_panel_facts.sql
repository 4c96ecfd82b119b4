WITH both_sides AS (
    SELECT *, false AS is_new FROM panel_facts UNION ALL SELECT *, true FROM ($prepare_facts)
)
SELECT * EXCLUDE (is_new),
    CASE WHEN NOT is_new THEN 'kept' WHEN count(*) OVER fact = 2 THEN 'updated' ELSE 'inserted' END
        AS merge_action,
    max(amount) FILTER (NOT is_new) OVER fact AS previous_amount
FROM both_sides
WINDOW fact AS (PARTITION BY facility, sale_month, market, packid)
QUALIFY is_new = max(is_new) OVER fact
