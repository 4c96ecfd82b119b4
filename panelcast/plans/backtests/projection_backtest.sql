WITH tested AS MATERIALIZED (
    FROM ($sample_universe)
    WHERE flag_sample = 1
    QUALIFY count(*) OVER (PARTITION BY province, city, district) > 1
),
sold AS MATERIALIZED (
    SELECT facility, t.province, market, sum(amount) AS amount
    FROM tested t JOIN panel_facts USING (facility)
    WHERE sale_year = '2019'
    GROUP BY ALL
),
predictions AS (
    SELECT province, market, coalesce(amount, 0) AS actual,
        est * sum(actual) OVER others / sum(est) OVER others AS predicted
    FROM tested
    JOIN (SELECT DISTINCT province, market FROM sold) USING (province)
    LEFT JOIN sold USING (facility, province, market)
    WINDOW others AS (
        PARTITION BY province, city, district, market
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT province, market, count(*) AS n_facilities, sum(actual) AS actual_amount,
    sum(predicted) AS predicted_amount, sum(abs(predicted - actual)) / sum(actual) AS error_share
FROM predictions
GROUP BY ALL
