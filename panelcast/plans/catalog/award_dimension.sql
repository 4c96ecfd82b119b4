WITH won AS (
    SELECT packid, d.sheet, unnest([
        'National', MAP {'玄京': '玄京', '沧浦': '沧浦', '霁川': '霁州', '樾原': '樾宁'}[province]
    ]) AS city
    FROM ($award_sheet_dates) d JOIN award_sheets USING (row_no)
)
SELECT DISTINCT city, molecule, won.packid, sheet
FROM won JOIN pack_audit a ON left(a.packid, 5) = left(won.packid, 5)
WHERE city IS NOT NULL AND molecule IS NOT NULL
