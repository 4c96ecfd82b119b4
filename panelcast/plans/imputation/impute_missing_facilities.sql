WITH compared_months AS (SELECT '201801' AS first_month, '201909' AS last_month),
roles AS MATERIALIZED (
    SELECT facility, NOT bool_or(sale_month BETWEEN '201910' AND '202006') AS is_target
    FROM panel_facts
    GROUP BY facility
    HAVING bool_or(province = '炎岭')
),
neighbours AS ($weighted_donors),
donor_rates AS MATERIALIZED ($neighbour_growth),
audit_rates AS ($no_audit_growth),
reported AS (FROM panel_facts JOIN roles USING (facility) WHERE is_target AND province = '炎岭'),
to_2019 AS (
    WITH batch AS (FROM reported WHERE sale_quarter = '2018Q4') FROM ($moved_batch)
),
to_2020 AS (
    WITH batch AS (FROM reported WHERE sale_quarter IN ('2019Q1', '2019Q2')) FROM ($moved_batch)
)
SELECT * EXCLUDE (growth_source, source_growth, jitter, growth), 1 AS flag
FROM (FROM to_2019 UNION ALL FROM to_2020)
WHERE units > 0 AND amount > 0
