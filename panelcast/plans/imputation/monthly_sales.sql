-- What a facility sold in a month, counted once across markets.
SELECT facility, sale_month, sum(amount) AS amount FROM ($pack_sales) GROUP BY ALL
