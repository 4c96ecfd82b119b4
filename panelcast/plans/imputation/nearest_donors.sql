WITH compared_months AS (SELECT '201701' AS first_month, '201803' AS last_month),
roles AS (
    SELECT DISTINCT facility, province = '沧浦' AS is_target FROM panel_facts
    WHERE province IN ('沧浦', '玄京') AND sale_month BETWEEN '201701' AND '201803'
)
SELECT * FROM ($weighted_donors)
