-- The rows of `batch`, all of one year, moved on by a year. The including statement defines it,
-- along with the growth in donor_rates and audit_rates.
WITH drawn AS (
    SELECT facility, sale_year, sale_quarter, sale_month, province, city, district, market, packid,
        units, amount,
        md5('1|=' || facility || '|=' || sale_month || '|=' || market || '|'
            || coalesce('=' || packid, '')) AS digest
    FROM batch
),
uncleaned AS (
    SELECT b.*, (('0x' || digest[:12])::BIGINT / pow(16, 12) * 2 - 1) * 0.05 AS jitter,
        if(a.base_amount = 0 AND a.next_amount > 0, 3, NULL) AS launch,
        CASE WHEN d.growth IS NOT NULL THEN 'donor'
            WHEN coalesce(a.growth, launch) IS NOT NULL THEN 'audit'
            ELSE 'default' END AS growth_source,
        coalesce(d.growth, a.growth, launch, 1) AS source_growth,
        coalesce(d.growth, a.growth + jitter, launch) AS raw_growth
    FROM drawn b
    LEFT JOIN donor_rates d ON d.facility = b.facility AND d.sale_month = b.sale_month
        AND d.packid IS NOT DISTINCT FROM b.packid
    LEFT JOIN audit_rates a ON a.packid = b.packid AND a.sale_quarter = b.sale_quarter
)
SELECT facility, (c.sale_year::INT + 1)::VARCHAR AS sale_year,
    (c.sale_year::INT + 1) || c.sale_quarter[5:] AS sale_quarter,
    (c.sale_month::INT + 100)::VARCHAR AS sale_month, province, city, district, market, packid,
    units * growth AS units, amount * growth AS amount, growth_source, source_growth, jitter, growth
FROM ($cleaned_growth) c
