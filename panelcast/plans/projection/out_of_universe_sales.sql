WITH reported AS (FROM panel_facts WHERE sale_month BETWEEN '201801' AND '202009'),
sales AS (SELECT facility, count(*) AS n_rows, sum(amount) AS amount FROM reported GROUP BY ALL)
SELECT s.*,
    CASE
        WHEN NOT EXISTS (FROM facility_universe u WHERE u.facility = s.facility) THEN 'not_listed'
        WHEN NOT EXISTS (
            FROM facility_universe u WHERE u.facility = s.facility AND drug_income > 0
        ) THEN 'no_size'
        ELSE 'no_place'
    END AS reason,
    n_rows, amount,
    amount / (SELECT sum(r.amount) FROM reported r WHERE r.province IS NOT DISTINCT FROM s.province)
        AS province_share
FROM ($sampled_facilities) s
JOIN sales USING (facility)
ANTI JOIN ($sample_universe) USING (facility)
