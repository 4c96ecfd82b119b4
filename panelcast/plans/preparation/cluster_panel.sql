-- The layout changes, and no row does.
SELECT facility, sale_year, sale_quarter, sale_month, province, city, district, market, packid,
    units, amount
FROM panel_facts
