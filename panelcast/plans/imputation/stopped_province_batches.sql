-- The stopped province moved on year by year. The including statement defines audit_rates.
WITH donor_rates AS MATERIALIZED ($donor_growth),
reported AS (SELECT * FROM panel_facts WHERE province = '沧浦'),
to_2018 AS MATERIALIZED (
    WITH batch AS (FROM reported WHERE sale_quarter BETWEEN '2017Q2' AND '2017Q4')
    FROM ($moved_batch)
),
to_2019 AS MATERIALIZED (
    WITH batch AS (FROM reported WHERE sale_quarter = '2018Q1' UNION ALL BY NAME FROM to_2018)
    FROM ($moved_batch)
),
to_2020 AS (
    WITH batch AS (FROM to_2019 WHERE sale_quarter <= '2019Q3')
    FROM ($moved_batch)
)
FROM to_2018 UNION ALL FROM to_2019 UNION ALL FROM to_2020
