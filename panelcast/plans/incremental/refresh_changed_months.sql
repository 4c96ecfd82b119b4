WITH lines AS (
    SELECT DISTINCT sale_month, regexp_replace(province, '[省市]', '', 'g') AS province,
        repeat('0', 7 - length(packcode)) || packcode AS packid,
        city, district, hospital, volume, amount
    FROM raw_feed
),
loads AS (
    SELECT sale_month, if(max(landed_at) >= TIMESTAMPTZ '2020-10-01 00:00:00+00', 2, 1) AS load_no
    FROM raw_feed
    GROUP BY sale_month
)
SELECT sale_month, province, packid, count(*) AS n_lines, coalesce(sum(amount), 0) AS amount,
    load_no
FROM lines JOIN loads USING (sale_month)
GROUP BY ALL
