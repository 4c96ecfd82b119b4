WITH compared_months AS (SELECT '201801' AS first_month, '202009' AS last_month),
roles AS MATERIALIZED (
    SELECT *, province = '碧屿' AS is_target FROM ($sampled_facilities) WHERE province IS NOT NULL
)
SELECT n.facility, sale_year, sale_quarter, sale_month, r.province, r.city, r.district, market,
    packid, sum(weight * units) AS units, sum(weight * amount) AS amount, 1 AS flag
FROM ($weighted_donors) n
JOIN roles r ON r.facility = n.facility
JOIN panel_facts p ON p.facility = n.donor AND market = 'Venous Disease'
GROUP BY ALL
