-- Every source's distance to the others of its language, and its ten most overused terms, on the
-- dense matrix of all sources and kept terms.
WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang,
           coalesce(source, '') AS source,
           translate(coalesce(text, ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
uses AS (
    SELECT document, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
),
groups AS (SELECT DISTINCT lang, source FROM texts),
kept AS (SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT document) >= 10),
counts AS (
    SELECT lang, source, term, count(document)::HUGEINT AS n
    FROM groups JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
),
rates AS (
    SELECT *, count(*) OVER own AS v,
           1 + 1000000000 * (n + 2) // (sum(n) OVER own + 2 * v) AS p,
           1 + 1000000000 * (sum(n) OVER (PARTITION BY lang, term) + 2)
               // (sum(n) OVER (PARTITION BY lang) + 2 * v) AS q
    FROM counts
    WINDOW own AS (PARTITION BY lang, source)
),
sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM rates a JOIN rates b USING (lang, term)
    GROUP BY ALL
),
parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM groups JOIN (SELECT lang, source AS item FROM groups) USING (lang)
    LEFT JOIN sums USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM rates WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 10
