WITH levels AS (
    SELECT 'city' AS geo_level, * FROM panel_facts
    UNION ALL
    SELECT 'nation', * REPLACE ('National' AS province, 'National' AS city) FROM panel_facts
),
sums AS (
    SELECT geo_level, sale_quarter, market, packid, province, city, sum(units) AS units,
        sum(amount) AS amount, count(DISTINCT facility) AS n_facilities
    FROM levels
    GROUP BY ALL
)
SELECT *, amount / sum(amount) OVER (PARTITION BY geo_level, sale_quarter, market, packid)
    AS national_share
FROM sums
