-- Mean APY per setter for four benchmark products, setters with more than 5 numeric quotes on them.
WITH q AS (
  SELECT accountnumber, prd_typ_join, TRY_CAST(trim(apy) AS DOUBLE) AS v FROM rate_quotes
  WHERE prd_typ_join IN ('12MCD10K', 'MM10K', 'SAV2.5K', 'INTCK0K')
)
SELECT accountnumber, count(*) AS quotes,
       avg(v) FILTER (WHERE prd_typ_join = '12MCD10K') AS apy_12MCD10K,
       avg(v) FILTER (WHERE prd_typ_join = 'MM10K') AS apy_MM10K,
       avg(v) FILTER (WHERE prd_typ_join = 'SAV2.5K') AS apy_SAV2_5K,
       avg(v) FILTER (WHERE prd_typ_join = 'INTCK0K') AS apy_INTCK0K
FROM q WHERE v IS NOT NULL GROUP BY accountnumber HAVING count(*) > 5
