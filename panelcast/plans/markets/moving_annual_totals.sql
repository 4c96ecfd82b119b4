WITH spread AS (
    SELECT *, sale_year::INT * 4 + sale_quarter[6]::INT - 1 + age AS anchor
    FROM (SELECT *, unnest(range(8)) AS age FROM panel_facts)
),
sums AS (
    SELECT province, city, market, packid, anchor // 4 || 'Q' || anchor % 4 + 1 AS anchor_quarter,
        'MAT' || anchor_quarter[3:] AS mat_label, sum(if(age < 4, amount, 0)) AS mat_amount,
        sum(if(age < 4, units, 0)) AS mat_units, sum(if(age < 4, 0, amount)) AS previous_amount
    FROM spread
    GROUP BY province, city, market, packid, anchor
)
SELECT *, mat_amount / nullif(previous_amount, 0) AS growth
FROM sums
WHERE anchor_quarter BETWEEN '2018Q4' AND '2020Q3'
