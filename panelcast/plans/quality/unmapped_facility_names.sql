WITH coded AS (SELECT * FROM ($register_names) WHERE facility IS NOT NULL),
senders AS (
    SELECT province, city, district, hospital, count(*) AS n_lines,
        coalesce(sum(amount), 0) AS amount,
        min(sale_month) AS first_month, max(sale_month) AS last_month
    FROM ($standardized_feed)
    WHERE feed <> 'city'
    GROUP BY ALL
)
SELECT *, (
    SELECT if(count(DISTINCT facility) = 1, min(facility), NULL) FROM coded c
    WHERE trim(c.hospital, ' ') = trim(s.hospital, ' ')
        AND c.province IS NOT DISTINCT FROM s.province AND c.city IS NOT DISTINCT FROM s.city
) AS suggested_facility
FROM senders s
WHERE NOT EXISTS (
    FROM coded c
    WHERE c.hospital = s.hospital AND c.province IS NOT DISTINCT FROM s.province
        AND c.city IS NOT DISTINCT FROM s.city AND c.district IS NOT DISTINCT FROM s.district
)
