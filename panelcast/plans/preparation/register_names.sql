-- Every name on a register row, official or alias.
SELECT row_no, facility, province, city, district, hospital, true AS is_official
FROM facility_list WHERE hospital IS NOT NULL
UNION ALL
SELECT row_no, facility, province, city, district, alias_name, false
FROM facility_list WHERE alias_name IS NOT NULL
