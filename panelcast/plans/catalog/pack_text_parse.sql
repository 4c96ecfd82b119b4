WITH texts AS (
    SELECT pack_desc, count(*) AS n_rows
    FROM (
        SELECT pack_desc FROM pack_audit
        UNION ALL SELECT pack_desc FROM pack_master
        UNION ALL SELECT pack_desc FROM deliveries
    )
    WHERE pack_desc IS NOT NULL
    GROUP BY ALL
)
SELECT pack_desc, pack_form, strength, pack_size, n_rows FROM (SELECT *, $pack_parts FROM texts)
