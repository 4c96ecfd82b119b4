WITH numbers AS (
    SELECT row_no, sheet,
        if(pack_text SIMILAR TO ' *[0-9]+(\.0)? *',
            ltrim(regexp_extract(pack_text, '[0-9]+'), '0'), NULL) AS digits,
        if(award_serial SIMILAR TO ' *[0-9]{1,6}(\.[0-9]+)? *',
            regexp_extract(award_serial, '[0-9]+'), NULL)::INT AS award_day,
        if(start_serial SIMILAR TO ' *[0-9]{1,6}(\.[0-9]+)? *',
            regexp_extract(start_serial, '[0-9]+'), NULL)::INT AS start_day
    FROM award_sheets
)
SELECT row_no, sheet, repeat('0', 7 - length(digits)) || digits AS packid,
    DATE '1899-12-30' + award_day AS award_date, DATE '1899-12-30' + start_day AS start_date,
    start_day - award_day AS lead_days
FROM numbers
