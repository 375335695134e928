-- Mean, exact median, count and spread of numeric APY per survey date and product.
SELECT datesurveyed, prd_typ_join, count(*) AS n, avg(v) AS mean, quantile_cont(v, 0.5) AS median, max(v) - min(v) AS spread
FROM (SELECT datesurveyed, prd_typ_join, TRY_CAST(trim(apy) AS DOUBLE) AS v FROM rate_quotes)
WHERE v IS NOT NULL GROUP BY 1, 2
