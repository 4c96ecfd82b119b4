WITH branches AS (
    SELECT facility, regexp_replace(province, '[省市]', '', 'g') AS province,
        replace(city, '市', '') AS city, district, drug_income, min(row_no) AS row_no
    FROM facility_universe
    WHERE facility IS NOT NULL AND drug_income > 0
    GROUP BY ALL
),
sized AS (
    SELECT facility, any_value(province ORDER BY row_no) AS province,
        any_value(city ORDER BY row_no) AS city, any_value(district ORDER BY row_no) AS district,
        sum(drug_income) AS est
    FROM branches
    GROUP BY facility
),
placed AS (
    SELECT u.facility, if(s.facility IS NULL, u.province, s.province) AS province,
        coalesce(s.city, u.city) AS city, coalesce(s.district, u.district) AS district, est,
        (s.facility IS NOT NULL)::INT AS flag_sample
    FROM sized u LEFT JOIN ($sampled_facilities) s ON s.facility = u.facility
)
SELECT * FROM placed WHERE province || city || district IS NOT NULL
