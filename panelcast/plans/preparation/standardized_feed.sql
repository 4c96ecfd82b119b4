-- Feed lines with bare place names, atc3, packid and units.
SELECT * REPLACE (
        regexp_replace(province, '[省市]', '', 'g') AS province,
        CASE city WHEN '市辖区' THEN '玄京' ELSE replace(city, '市', '') END AS city),
    left(atc4, 4) AS atc3,
    repeat('0', 7 - length(packcode)) || packcode AS packid,
    coalesce(volume, amount / nullif(price, 0)) AS units
FROM raw_feed
