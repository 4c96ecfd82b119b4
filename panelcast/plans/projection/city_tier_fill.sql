WITH members AS (SELECT replace(city, '市', '') AS city, facility FROM facility_universe),
tiers AS (
    SELECT city, coalesce(city_tier, first_tier) AS tier, tier_source
    FROM city_list JOIN ($first_city_tiers) USING (city)
    UNION
    SELECT city, 1, 'unlisted' FROM members ANTI JOIN city_list USING (city) WHERE city IS NOT NULL
)
SELECT city, tier, tier_source, count(DISTINCT facility) AS n_facilities
FROM tiers LEFT JOIN members USING (city)
GROUP BY ALL
