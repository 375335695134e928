-- Mean and exact median APY per quarter-end, setter and product.
SELECT CAST(last_day(date_trunc('quarter', datesurveyed) + INTERVAL 2 MONTH) AS DATE) AS quarter_end, accountnumber, prd_typ_join,
       count(*) AS n, avg(v) AS mean, quantile_cont(v, 0.5) AS median
FROM (SELECT *, TRY_CAST(trim(apy) AS DOUBLE) AS v FROM rate_quotes) WHERE v IS NOT NULL GROUP BY 1, 2, 3
