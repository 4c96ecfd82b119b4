WITH audit_rates AS ($no_audit_growth)
SELECT * EXCLUDE (growth_source, source_growth, jitter, growth), 1 AS flag
FROM ($stopped_province_batches)
WHERE units > 0 AND amount > 0
