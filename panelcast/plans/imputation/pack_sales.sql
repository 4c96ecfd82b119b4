-- What a facility sold of a pack in a month, counted once across markets.
SELECT facility, packid, sale_month, sum(DISTINCT round(amount, 6)) AS amount
FROM panel_facts
GROUP BY ALL
