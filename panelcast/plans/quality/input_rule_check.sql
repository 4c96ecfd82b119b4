WITH checked (input, key, required) AS (
    SELECT 'raw_feed', [line_no::VARCHAR],
        line_no || feed || landed_at || sale_year || sale_quarter || sale_month FROM raw_feed
    UNION ALL SELECT 'coded_feed', NULL, sale_month FROM coded_feed
    UNION ALL SELECT 'panel_facts', [facility, sale_month, market, packid],
        facility || sale_year || sale_quarter || sale_month || market || units || amount
        FROM panel_facts
    UNION ALL SELECT input, [row_no::VARCHAR], row_no || others FROM (
        SELECT 'facility_list', row_no, '' FROM facility_list
        UNION ALL SELECT 'facility_universe', row_no, '' FROM facility_universe
        UNION ALL SELECT 'deliveries', row_no,
            delivery_id || channel || city || period_type || period_label || market || packcode
            FROM deliveries
        UNION ALL SELECT 'city_list', row_no, city FROM city_list
        UNION ALL SELECT 'market_defs', row_no, atc3 || molecule FROM market_defs
        UNION ALL SELECT 'pack_audit', row_no, packid FROM pack_audit
        UNION ALL SELECT 'pack_master', row_no, edition || packid FROM pack_master
        UNION ALL SELECT 'award_sheets', row_no, sheet::VARCHAR FROM award_sheets
        UNION ALL SELECT 'price_overrides', row_no, channel || city || market || packid
            FROM price_overrides
    ) sheets (input, row_no, others)
),
inputs (input) AS (
    SELECT unnest([
        'raw_feed', 'coded_feed', 'panel_facts', 'facility_list', 'facility_universe', 'deliveries',
        'city_list', 'market_defs', 'pack_audit', 'pack_master', 'award_sheets', 'price_overrides'])
),
months AS (
    SELECT 'raw_feed' AS input, sale_year::VARCHAR AS y, sale_quarter AS q, sale_month::VARCHAR AS m
    FROM raw_feed
    UNION ALL SELECT 'panel_facts', sale_year, sale_quarter, sale_month FROM panel_facts
),
bad_months AS (
    FROM months
    WHERE (m SIMILAR TO '[0-9]{4}(0[1-9]|1[0-2])' AND y = m[:4]
        AND q = y || 'Q' || (try_cast(m[5:] AS INT) + 2) // 3) IS NOT TRUE
),
repeated AS (SELECT input, key FROM checked GROUP BY ALL HAVING count(*) > 1),
moved AS (
    SELECT facility FROM panel_facts
    GROUP BY ALL HAVING count(DISTINCT [province, city, district]) > 1
)
SELECT input, 'required columns are filled' AS rule,
    (SELECT count(*) FROM checked c WHERE c.input = i.input AND required IS NULL) AS n_breaches
FROM inputs i
UNION ALL
SELECT input, 'the key is unique', (SELECT count(*) FROM repeated r WHERE r.input = i.input)
FROM inputs i WHERE input <> 'coded_feed'
UNION ALL
SELECT input, 'period labels are valid and agree',
    (SELECT count(*) FROM bad_months b WHERE b.input = i.input)
FROM inputs i WHERE input IN ('raw_feed', 'panel_facts')
UNION ALL
SELECT 'deliveries', 'period labels are valid and agree', count(*) FROM deliveries
WHERE (period_type || period_label SIMILAR TO '(QTR|MATMAT)[0-9]{4}Q[1-4]') IS NOT TRUE
UNION ALL
SELECT 'panel_facts', 'measures are positive', count(*) FROM panel_facts
WHERE (units > 0 AND amount > 0) IS NOT TRUE
UNION ALL
SELECT 'panel_facts', 'a facility has one place', count(*) FROM moved
