WITH projected AS MATERIALIZED ($project_sample),
members AS MATERIALIZED ($pool_members),
sources AS MATERIALIZED (
    SELECT facility, sale_quarter, market, amount, sample_city, sample_district,
        coalesce(m.province, p.province) AS province, coalesce(m.city, p.city) AS city,
        coalesce(m.district, p.district) AS district
    FROM (
        SELECT facility, sale_quarter, market, province, city, district, sum(amount) AS amount
        FROM panel_facts
        WHERE sale_month BETWEEN '201801' AND '202009' AND packid IS NOT NULL
        GROUP BY ALL
    ) p LEFT JOIN members m USING (facility)
),
-- Every facility's sales, and what they become at each unsampled facility of its pool.
in_provinces AS MATERIALIZED (
    SELECT facility, sale_quarter, market, 'observed' AS part, province, city, district, amount
    FROM sources
    UNION ALL
    SELECT s.facility, sale_quarter, market, 'pool', province, m.city, m.district,
        amount * est / sampled_est
    FROM sources s
    JOIN ($pool_coverage) c USING (province, sample_city, sample_district)
    JOIN members m USING (province, sample_city, sample_district)
    WHERE c.projected AND flag_sample = 0
),
parts AS (
    SELECT facility, sale_quarter, market, part, amount FROM in_provinces
    UNION ALL
    SELECT facility, sale_quarter, market, 'uncovered', amount * factor
    FROM in_provinces p JOIN ($uncovered_matches)
        ON p.province = donor_province AND p.city = donor_city AND p.district = donor_district
)
SELECT facility, sale_quarter, market,
    sum(if(part = 'observed', amount, 0)) AS observed_amount,
    sum(if(part = 'pool', amount, 0)) AS pool_amount,
    sum(if(part = 'uncovered', amount, 0)) AS uncovered_amount,
    sum(amount) AS total_amount,
    total_amount / sum(total_amount) OVER (PARTITION BY sale_quarter, market) AS national_share
FROM parts
GROUP BY facility, sale_quarter, market
