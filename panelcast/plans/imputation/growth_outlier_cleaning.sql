WITH uncleaned AS (
    SELECT *, next_amount / amount AS raw_growth FROM ($year_pairs)
    WHERE sale_month BETWEEN '201701' AND '201909'
)
SELECT facility, sale_month, market, packid, raw_growth, capped_growth, replaced, growth
FROM ($cleaned_growth)
