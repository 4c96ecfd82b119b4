WITH forms AS (
    SELECT *, trim(regexp_extract(pack_desc, '^(\P{Nd}*)\p{Nd}', 1), ' ' || chr(9)) AS form
    FROM pack_audit
),
routed AS (
    SELECT DISTINCT c.row_no, drug_kind, c.atc3, c.molecule, mat_amount,
        CASE drug_kind
            WHEN '西药' THEN CASE
                WHEN form IN ('CAP', 'SOL UNIT DOS', 'TAB', 'TAB FLM CTD', 'TAB SC') THEN '口服'
                WHEN form IN ('CRM', 'GEL', 'OINT RECTAL', 'SUPPOS') THEN '外用'
                WHEN form IN ('AMP', 'INF VIAL DRY', 'INFUSION', 'VIAL DRY') THEN '注射' END
            WHEN '中药' THEN CASE
                WHEN form IN ('CAP', 'GRAN U/DOSE', 'PILL', 'TAB FLM CTD', 'TAB SC') THEN '口服'
                WHEN form IN ('AEROSOL', 'LIQ', 'LOT', 'OINT', 'OINT U/DOSE', 'SUPPOS')
                    THEN '外用' END
        END AS route
    FROM market_defs c
    LEFT JOIN forms f ON f.atc3 = c.atc3 AND f.molecule = c.molecule AND (
        drug_kind = '西药'
        OR f.product IS NOT DISTINCT FROM left(c.product, 19) || right(c.product, 3))
    WHERE market IS NULL AND drug_kind IN ('西药', '中药')
),
sums AS (
    SELECT drug_kind, atc3, molecule, route, coalesce(sum(mat_amount), 0) AS mat_amount
    FROM routed
    GROUP BY ALL
)
SELECT *, mat_amount / nullif(sum(mat_amount) OVER (PARTITION BY drug_kind), 0) AS share FROM sums
