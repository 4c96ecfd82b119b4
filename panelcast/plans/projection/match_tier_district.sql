WITH projected AS ($project_sample)
SELECT * FROM ($tier_matches)
