SELECT province, sample_city, sample_district, count(DISTINCT (city, district)) AS n_districts,
    count(*) AS n_facilities, sum(flag_sample)::BIGINT AS n_sampled, sum(est) AS total_est,
    sum(est * flag_sample) AS sampled_est, n_sampled / n_facilities AS coverage,
    5 * n_sampled < 4 * n_facilities AS projected,
    if(projected, total_est / sampled_est, 1) AS expansion
FROM ($pool_members)
GROUP BY province, sample_city, sample_district
