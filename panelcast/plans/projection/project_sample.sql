WITH members AS MATERIALIZED ($pool_members),
reported AS (
    FROM panel_facts WHERE sale_month BETWEEN '201801' AND '202009' AND packid IS NOT NULL
),
open_pools AS (
    SELECT province, sample_city, sample_district, sum(est * flag_sample) AS sampled_est
    FROM members
    GROUP BY ALL
    HAVING 5 * sum(flag_sample) < 4 * count(*)
),
pool_sales AS (
    SELECT m.province, sample_city, sample_district, sale_month, market, packid,
        sum(units) AS units, sum(amount) AS amount
    FROM reported JOIN members m USING (facility)
    GROUP BY ALL
),
facility_sales AS (
    SELECT sale_month, province, city, district, market, packid, flag_sample,
        est * units / sampled_est AS units, est * amount / sampled_est AS amount
    FROM members
    JOIN open_pools USING (province, sample_city, sample_district)
    JOIN pool_sales USING (province, sample_city, sample_district)
    WHERE flag_sample = 0
    UNION ALL
    SELECT sale_month, m.province, m.city, m.district, market, packid, 1, units, amount
    FROM reported JOIN members m USING (facility)
    UNION ALL
    SELECT sale_month, province, city, district, market, packid, 1, units, amount
    FROM reported ANTI JOIN members USING (facility)
)
SELECT * REPLACE (sum(units) AS units, sum(amount) AS amount) FROM facility_sales GROUP BY ALL
