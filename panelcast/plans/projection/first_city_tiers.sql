-- Each listed city's first tier, or 5 if it has none.
SELECT city, coalesce(any_value(city_tier ORDER BY row_no), 5) AS first_tier,
    if(count(city_tier) > 0, 'listed', 'blank') AS tier_source
FROM city_list
GROUP BY city
