WITH sums AS (
    SELECT sale_quarter, province, city, market, left(packid, 5) AS prodid, sum(amount) AS amount
    FROM panel_facts
    GROUP BY ALL
),
products AS (
    SELECT left(packid, 5) AS prodid, any_value(product ORDER BY row_no) AS product,
        any_value(corp ORDER BY row_no) AS corp
    FROM pack_audit
    GROUP BY ALL
)
SELECT sale_quarter, province, city, market, prodid, product, corp, amount,
    amount / sum(amount) OVER rivals AS share,
    rank() OVER (rivals ORDER BY round(amount, 4) DESC)::INT AS share_rank
FROM sums LEFT JOIN products USING (prodid)
WINDOW rivals AS (PARTITION BY sale_quarter, province, city, market)
