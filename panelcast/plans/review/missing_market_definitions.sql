SELECT delivery_id, atc3, molecule, market
FROM (
    SELECT *, unnest((SELECT list(DISTINCT delivery_id) FROM deliveries)) AS delivery_id
    FROM ($market_definitions)
)
ANTI JOIN deliveries USING (delivery_id, molecule)
