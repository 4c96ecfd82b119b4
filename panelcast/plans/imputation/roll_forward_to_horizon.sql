WITH RECURSIVE
rates AS MATERIALIZED (
    SELECT market, packid, sale_month, least(sum(next_amount) / sum(amount), 3) AS rate
    FROM ($year_pairs)
    WHERE next_amount IS NOT NULL
    GROUP BY ALL
),
ends AS (SELECT facility, max(sale_month::INT) AS last_month FROM panel_facts GROUP BY ALL),
steps AS (
    SELECT facility, sale_month, market, packid, 0 AS step_no, 1e0 AS growth, units, amount
    FROM panel_facts JOIN ends USING (facility)
    WHERE last_month < 202009 AND sale_month::INT > last_month - 100
    UNION ALL
    SELECT facility, (s.sale_month::INT + 100)::VARCHAR, s.market, s.packid, step_no + 1,
        coalesce(rate, 1), units * coalesce(rate, 1), amount * coalesce(rate, 1)
    FROM steps s
    LEFT JOIN rates r ON r.market = s.market AND r.packid IS NOT DISTINCT FROM s.packid
        AND r.sale_month = s.sale_month
    WHERE s.sale_month <= '201909'
)
SELECT * FROM steps WHERE step_no > 0
