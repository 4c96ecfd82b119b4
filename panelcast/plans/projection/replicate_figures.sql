-- The national figures, also for whole markets, without the facilities that `left_out` lists.
WITH remaining AS MATERIALIZED (FROM panel_facts ANTI JOIN left_out USING (facility))
FROM (
    WITH panel_facts AS (FROM remaining)
    SELECT sale_month[:4] || 'Q' || (sale_month[5:]::INT + 2) // 3 AS sale_quarter, market, packid,
        sum(amount) AS amount
    FROM ($project_nation)
    GROUP BY sale_quarter, market, ROLLUP (packid)
)
