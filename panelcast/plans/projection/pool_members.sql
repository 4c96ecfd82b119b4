-- The facilities of the sampled provinces with the pools they belong to.
SELECT u.*, sample_city, sample_district
FROM ($sample_universe) u JOIN ($match_sample_district) USING (province, city, district)
