WITH ours AS (
    SELECT sale_month[:4] || 'Q' || (sale_month[5:]::INT + 2) // 3 AS sale_quarter, market, packid,
        sum(amount * flag_sample) AS observed_amount, sum(amount) AS projected_amount
    FROM ($project_nation)
    GROUP BY ALL
),
theirs AS (
    SELECT sale_quarter, market, packid, sum(amount) AS audit_amount
    FROM ($audit_market_review)
    GROUP BY ALL
)
SELECT *, projected_amount / audit_amount AS audit_ratio
FROM ours FULL JOIN theirs USING (sale_quarter, market, packid)
