WITH senders AS MATERIALIZED (
    SELECT province, city, hospital, count(*) AS n_lines, sum(amount) AS amount
    FROM ($lost_lines)
    GROUP BY ALL
),
-- DuckDB counts edits in bytes, so each pair is first spelt in a one-byte alphabet of its own.
spelt AS (
    SELECT s.*, m.facility, string_split(s.hospital, '') AS ours,
        string_split(m.hospital, '') AS theirs, list_sort(list_distinct(ours || theirs)) AS letters
    FROM senders s LEFT JOIN ($facility_name_map) m
        ON s.province IS NOT DISTINCT FROM m.province AND s.city IS NOT DISTINCT FROM m.city
),
closest AS (
    SELECT *, if(facility IS NULL, 99, levenshtein(
        array_to_string([chr(list_position(letters, c)) FOR c IN ours IF c <> ''], ''),
        array_to_string([chr(list_position(letters, c)) FOR c IN theirs IF c <> ''], ''))) AS edits
    FROM spelt
    QUALIFY edits = min(edits) OVER (PARTITION BY province, city, hospital)
)
SELECT province, city, hospital,
    CASE WHEN edits > 2 THEN 'unmatched' WHEN count(DISTINCT facility) > 1 THEN 'tied'
        ELSE 'matched' END AS status,
    if(status = 'matched', min(facility), NULL) AS facility,
    if(edits <= 2, edits, NULL)::INT AS edit_distance, n_lines, amount
FROM closest
GROUP BY province, city, hospital, edits, n_lines, amount
