-- The matches of the cities without rows in `projected`, with their capped slope as `factor`.
WITH matches AS MATERIALIZED ($tier_matches),
lent AS MATERIALIZED (
    FROM (
        SELECT * RENAME (province AS donor_province, city AS donor_city, district AS donor_district)
        FROM projected
    ) SEMI JOIN matches USING (donor_province, donor_city, donor_district)
),
weights AS (
    SELECT donor_province, donor_city, donor_district,
        count(DISTINCT (market, packid)) * (SELECT count(DISTINCT sale_month) FROM lent) AS weight
    FROM lent
    GROUP BY donor_province, donor_city, donor_district
),
repeated_slopes AS (
    SELECT slope, unnest(range(weight))
    FROM matches JOIN weights USING (donor_province, donor_city, donor_district)
)
SELECT *, least(slope, (SELECT quantile_cont(slope, 0.9) FROM repeated_slopes)) AS factor
FROM matches ANTI JOIN projected USING (city)
