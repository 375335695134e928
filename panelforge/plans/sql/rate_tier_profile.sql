-- Per year and tier: quote rows, distinct setters, share of the year's setters, retained at 10%.
WITH q AS (SELECT year(datesurveyed) AS year, prd_typ_join, trim(productdescription) AS description, accountnumber FROM rate_quotes),
t AS (SELECT year, prd_typ_join, description, count(*) AS rows, count(DISTINCT accountnumber) AS setters FROM q GROUP BY 1, 2, 3),
y AS (SELECT year, count(DISTINCT accountnumber) AS n FROM q GROUP BY 1)
SELECT t.year, prd_typ_join, description, rows, setters, setters / n AS share, setters / n >= 0.10 AS retained
FROM t JOIN y ON t.year = y.year
