WITH earliest AS (
    SELECT * FROM ($register_names)
    WHERE facility IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY province, city, district, hospital, is_official)
)
SELECT province, city, district, hospital, facility, bool_or(is_official) AS is_official
FROM earliest
GROUP BY ALL
