WITH starts AS (
    SELECT regexp_replace(province, '[省市]', '', 'g') AS province, packid, min(start_date) AS start
    FROM ($award_sheet_dates) JOIN award_sheets USING (row_no)
    WHERE start_date IS NOT NULL
    GROUP BY ALL
),
sales AS (
    SELECT DISTINCT province, packid, start, facility, units, amount,
        date_diff('month', start, strptime(sale_month, '%Y%m')) AS months_on,
        months_on BETWEEN -6 AND -1 AS is_before, months_on BETWEEN 1 AND 6 AS is_after
    FROM starts JOIN panel_facts USING (province, packid)
)
SELECT province, packid, strftime(start, '%Y%m') AS start_month,
    coalesce(sum(units) FILTER (is_before), 0) AS units_before,
    coalesce(sum(units) FILTER (is_after), 0) AS units_after,
    sum(amount) FILTER (is_before) / units_before AS price_before,
    sum(amount) FILTER (is_after) / units_after AS price_after,
    price_after / price_before AS price_ratio
FROM sales
GROUP BY province, packid, start
