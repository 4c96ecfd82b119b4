WITH districts AS MATERIALIZED (
    SELECT province, city, district, count(*) AS n_facilities,
        sum(flag_sample)::BIGINT AS n_sampled, sum(est) / count(*) AS mean_est
    FROM ($sample_universe)
    GROUP BY ALL
)
SELECT d.*, s.city AS sample_city, s.district AS sample_district,
    abs(d.mean_est - s.mean_est) AS est_gap
FROM districts d JOIN districts s ON s.province = d.province AND s.n_sampled > 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY d.province, d.city, d.district
    ORDER BY (s.city, s.district) <> (d.city, d.district), est_gap, s.city, -s.mean_est, s.district)
