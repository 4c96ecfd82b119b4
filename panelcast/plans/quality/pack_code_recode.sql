WITH codes AS (
    SELECT packcode, city, packid, count(*) AS n_lines FROM ($standardized_feed) GROUP BY ALL
),
moved AS (SELECT * REPLACE (($renumbered_pack) AS packid), codes.packid AS padded FROM codes)
SELECT packcode, city, padded, packid AS renumbered, ($recoded_pack) AS packid, n_lines
FROM moved
