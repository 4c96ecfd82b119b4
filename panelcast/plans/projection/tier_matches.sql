-- Districts matched to those that have rows in `projected`, which the including statement defines.
WITH districts AS MATERIALIZED (
    SELECT province, city, district, coalesce(first_tier, 1) AS tier, sum(est) AS est
    FROM ($sample_universe) LEFT JOIN ($first_city_tiers) USING (city)
    GROUP BY ALL
),
donors AS (
    FROM districts SEMI JOIN projected USING (province, city, district)
    WHERE province NOT IN ('玄京', '沧浦')
)
SELECT d.*, o.province AS donor_province, o.city AS donor_city, o.district AS donor_district,
    o.est AS donor_est, d.est / o.est AS slope
FROM districts d JOIN donors o ON o.tier = d.tier
QUALIFY 1 = rank() OVER (PARTITION BY d.province, d.city, d.district ORDER BY abs(d.est - o.est))
