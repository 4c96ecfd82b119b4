WITH typical AS (
    SELECT packid, sale_quarter, median(amount / units) AS typical_price
    FROM (SELECT DISTINCT packid, sale_quarter, facility, sale_month, units, amount FROM panel_facts)
    GROUP BY ALL
    HAVING count(DISTINCT facility) >= 3
),
judged AS (
    SELECT p.*, units AS reported_units, typical_price,
        coalesce(round(amount / units / typical_price, 9) NOT BETWEEN 0.2 AND 5, false) AS repaired
    FROM panel_facts p LEFT JOIN typical USING (packid, sale_quarter)
)
SELECT * REPLACE (if(repaired, amount / typical_price, units) AS units) FROM judged
