-- The facilities with rows in the reporting period, and their places.
SELECT facility, min(province) AS province, min(city) AS city, min(district) AS district
FROM panel_facts
WHERE sale_month BETWEEN '201801' AND '202009'
GROUP BY facility
