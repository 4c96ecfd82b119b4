-- The first three of ranked_donors with their sequential weights.
WITH nearest AS MATERIALIZED (SELECT * FROM ($ranked_donors) WHERE knn_level <= 3),
closeness AS (
    SELECT facility,
        sum(if(knn_level = 1, 1 / (distance + 1), 0)) AS a,
        sum(if(knn_level = 2, 1 / (distance + 1), 0)) AS b,
        sum(if(knn_level = 3, 1 / (distance + 1), 0)) AS c
    FROM nearest GROUP BY ALL
),
weights AS (
    SELECT facility, a / (a + b + c) AS w1, b / (w1 + b + c) AS w2, c / (w1 + w2 + c) AS w3
    FROM closeness
)
SELECT nearest.*, [w1, w2, w3][knn_level] AS weight FROM nearest JOIN weights USING (facility)
