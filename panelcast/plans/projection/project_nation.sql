WITH projected AS MATERIALIZED ($project_sample)
FROM projected
UNION ALL
SELECT sale_month, m.province, m.city, m.district, market, packid, 0,
    sum(units * factor), sum(amount * factor)
FROM ($uncovered_matches) m JOIN projected p
    ON p.province = donor_province AND p.city = donor_city AND p.district = donor_district
GROUP BY ALL
