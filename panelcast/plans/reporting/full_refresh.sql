WITH panel_facts AS MATERIALIZED (
    FROM ($prepare_facts) WHERE sale_month SIMILAR TO '[0-9]{4}(0[1-9]|1[0-2])'
)
SELECT * FROM ($final_report)
