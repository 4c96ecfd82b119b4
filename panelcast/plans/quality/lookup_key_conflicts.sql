WITH listed AS ($register_names),
answers (lookup, parts, answer) AS (
    SELECT 'name_to_code', [province, city, district, hospital], facility FROM listed
    UNION SELECT 'name_to_district', [province, city, hospital], district FROM listed
    UNION SELECT 'code_to_district', [facility], district FROM facility_list
        WHERE facility IS NOT NULL
    UNION SELECT 'city_to_tier', [city], city_tier::VARCHAR FROM city_list
    UNION SELECT 'product_to_molecule', [left(packid, 5)], molecule FROM pack_audit
    UNION SELECT 'molecule_to_market', [atc3, molecule], market FROM market_defs
    UNION SELECT 'override', [channel, city, market, molecule, product, packid], row_no::VARCHAR
        FROM price_overrides
),
counted AS (SELECT lookup, parts, count(answer) AS n_answers FROM answers GROUP BY ALL)
SELECT lookup, array_to_string([coalesce(part, '') FOR part IN parts], '|') AS key_text, n_answers
FROM counted
WHERE n_answers > 1
