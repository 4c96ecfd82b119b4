-- Panel rows with the amount of their facility, market and pack one year later.
SELECT b.*, l.amount AS next_amount
FROM panel_facts b
LEFT JOIN panel_facts l ON l.facility = b.facility AND l.market = b.market
    AND l.packid IS NOT DISTINCT FROM b.packid AND l.sale_month::INT = b.sale_month::INT + 100
