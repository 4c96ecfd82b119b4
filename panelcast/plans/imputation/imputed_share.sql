SELECT province, sale_quarter, market,
    sum(amount * (1 - flag)) AS observed_amount,
    sum(amount * flag) AS imputed_amount,
    sum(amount * flag) / sum(amount) AS imputed_share,
    count(DISTINCT facility) FILTER (flag = 0) AS n_observed,
    count(DISTINCT facility) FILTER (flag = 1) AS n_imputed
FROM ($complete_panel)
GROUP BY ALL
