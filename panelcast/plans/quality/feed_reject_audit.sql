WITH lines AS (
    SELECT *, min(line_no) OVER (PARTITION BY
        sale_month, province, city, district, hospital, atc3, molecule, packid, units, amount
    ) AS first_line
    FROM ($standardized_feed)
    WHERE feed <> 'city'
),
judged AS (
    SELECT *, CASE
        WHEN line_no > first_line THEN 'repeat'
        WHEN NOT EXISTS (
            FROM ($facility_name_map) m
            WHERE l.hospital = m.hospital AND l.province IS NOT DISTINCT FROM m.province
                AND l.city IS NOT DISTINCT FROM m.city
                AND l.district IS NOT DISTINCT FROM m.district
        ) THEN 'unknown_facility'
        WHEN NOT EXISTS (
            FROM ($market_definitions) d WHERE d.atc3 = l.atc3 AND d.molecule = l.molecule
        ) THEN 'no_market'
        WHEN units > 0 AND amount > 0 THEN 'accepted'
        ELSE 'not_positive'
    END AS status
    FROM lines l
)
SELECT feed, sale_quarter, status, count(*) AS n_lines, coalesce(sum(amount), 0) AS amount
FROM judged
GROUP BY ALL
