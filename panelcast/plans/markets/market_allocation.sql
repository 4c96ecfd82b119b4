WITH split AS (
    SELECT *, $market_factor AS factor FROM panel_facts LEFT JOIN ($first_audit_rows) USING (packid)
)
SELECT sale_quarter, province, city, market, sum(amount) AS amount_raw, sum(units) AS units_raw,
    sum(amount * factor) AS amount, sum(units * factor) AS units,
    sum(if(factor = 1, 0, amount)) AS split_amount_raw
FROM split
GROUP BY ALL
