WITH RECURSIVE
coded AS (SELECT * FROM ($register_names) WHERE facility IS NOT NULL),
links AS (
    SELECT DISTINCT a.facility AS here, b.facility AS there
    FROM coded a JOIN coded b USING (province, city, district, hospital)
),
reachable (facility, other) AS (
    SELECT facility, facility FROM facility_list WHERE facility IS NOT NULL
    UNION
    SELECT facility, there FROM reachable JOIN links ON other = here
)
SELECT facility, min(other) AS group_code, count(*) AS group_size
FROM reachable
GROUP BY facility
