WITH compared_months AS (SELECT '201801' AS first_month, '201812' AS last_month),
years AS (
    SELECT facility, sum(amount) FILTER (sale_month LIKE '2018%') AS earlier,
        sum(amount) FILTER (sale_month LIKE '2019%') AS later
    FROM ($monthly_sales)
    GROUP BY ALL
),
roles AS MATERIALIZED (
    SELECT years.*, province = '樾原' AS is_target
    FROM years JOIN ($sampled_facilities) USING (facility)
    WHERE province IN ('樾原', '玄京') AND earlier IS NOT NULL AND later IS NOT NULL
),
lent AS (
    SELECT n.facility, knn_level, earlier / (distance + 1) AS earlier,
        later / (distance + 1) AS later
    FROM ($ranked_donors) n JOIN roles d ON d.facility = n.donor
),
predictions AS (
    SELECT k, t.later AS actual,
        t.earlier * least(coalesce(sum(l.later) / sum(l.earlier), 1), 3) AS predicted
    FROM (SELECT *, unnest([0, 1, 3, 5, 10]) AS k FROM roles WHERE is_target) t
    LEFT JOIN lent l ON l.facility = t.facility AND knn_level <= k
    GROUP BY k, t.facility, t.earlier, t.later
)
SELECT k, count(*) AS n_targets, sum(actual) AS actual_amount, sum(predicted) AS predicted_amount,
    sum(abs(predicted - actual)) / sum(actual) AS error_share
FROM predictions
GROUP BY k
