WITH figures AS (
    SELECT facility, count(*) AS n_rows, sum(amount) AS total_amount,
        list_sort(list((sale_month, market, packid, units, amount))) AS all_rows
    FROM panel_facts
    GROUP BY facility
)
SELECT facility, min(facility) OVER alike AS twin_of, count(*) OVER alike AS n_codes, n_rows,
    total_amount AS amount
FROM figures
WINDOW alike AS (PARTITION BY all_rows)
QUALIFY facility <> twin_of
