WITH audit_rates AS MATERIALIZED ($audit_growth)
SELECT * FROM ($stopped_province_batches)
