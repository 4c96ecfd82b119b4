WITH ordered AS (
    SELECT *, row_number() OVER (
        ORDER BY is_official DESC, province NULLS LAST, city NULLS LAST, district NULLS LAST) AS n
    FROM ($facility_name_map)
)
SELECT facility,
    any_value(province ORDER BY n) AS province,
    any_value(city ORDER BY n) AS city,
    any_value(district ORDER BY n) AS district,
    count(DISTINCT [ordered.province, ordered.city, ordered.district]) AS n_addresses,
    count(DISTINCT hospital) AS n_names
FROM ordered
GROUP BY facility
