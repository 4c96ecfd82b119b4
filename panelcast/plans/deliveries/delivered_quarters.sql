-- The delivered rows that cover a single quarter.
SELECT *, period_label AS sale_quarter FROM ($identified_deliveries) WHERE period_type = 'QTR'
