SELECT market, packid, atc3, atc4, molecule, $class_labels, amount
FROM (SELECT market, packid, sum(amount) AS amount FROM panel_facts GROUP BY ALL)
LEFT JOIN ($first_audit_rows) USING (packid)
