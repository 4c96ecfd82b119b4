WITH sampled AS MATERIALIZED (FROM ($pool_members) WHERE flag_sample = 1),
sold AS MATERIALIZED (
    SELECT facility, s.province, sample_city, sample_district, sale_quarter, market,
        sum(amount) AS amount
    FROM sampled s JOIN panel_facts USING (facility)
    WHERE sale_month BETWEEN '201801' AND '202009' AND packid IS NOT NULL
    GROUP BY ALL
),
strays AS (
    SELECT *, coalesce(amount, 0) - est * sum(amount) OVER pool / sum(est) OVER pool AS residual
    FROM sampled
    JOIN (SELECT DISTINCT * EXCLUDE (facility, amount) FROM sold)
        USING (province, sample_city, sample_district)
    LEFT JOIN sold USING (facility, province, sample_city, sample_district, sale_quarter, market)
    WINDOW pool AS (PARTITION BY province, sample_city, sample_district, sale_quarter, market)
),
strata AS (
    SELECT province, sale_quarter, market, sum(amount) * expansion AS estimate,
        projected AND n_sampled = 1 AS unmeasured,
        if(projected, pow(n_facilities, 2) * (1 - coverage) * var_samp(residual) / n_sampled, 0)
            AS variance
    FROM strays JOIN ($pool_coverage) USING (province, sample_city, sample_district)
    GROUP BY province, sample_city, sample_district, sale_quarter, market, expansion, projected,
        n_sampled, n_facilities, coverage
    UNION ALL
    SELECT province, sale_quarter, market, amount, false, NULL
    FROM panel_facts ANTI JOIN sampled USING (facility)
    WHERE sale_month BETWEEN '201801' AND '202009' AND packid IS NOT NULL
)
SELECT province, sale_quarter, market, sum(estimate) AS projected_amount,
    if(bool_or(unmeasured), NULL, sqrt(coalesce(sum(variance), 0))) AS standard_error,
    standard_error / projected_amount AS relative_error,
    sum(if(unmeasured, estimate, 0)) / projected_amount AS unmeasured_share,
    sqrt(sum(variance)) AS measured_error
FROM strata
GROUP BY province, sale_quarter, market
