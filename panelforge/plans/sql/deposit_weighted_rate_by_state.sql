-- Deposit-weighted APY by state and product in the latest survey year.
WITH yr AS (SELECT max(year(datesurveyed)) AS y FROM rate_quotes),
a AS (
  SELECT accountnumber AS acct_nbr_rt, prd_typ_join, avg(TRY_CAST(trim(apy) AS DOUBLE)) AS apy
  FROM rate_quotes, yr WHERE year(datesurveyed) = yr.y AND TRY_CAST(trim(apy) AS DOUBLE) IS NOT NULL GROUP BY 1, 2
), b AS (
  SELECT acct_nbr_rt, state, CAST(branch_deposits AS DOUBLE) AS dep FROM rate_setters
  WHERE rssd_id IS NOT NULL AND branch_deposits IS NOT NULL
)
SELECT state, prd_typ_join, count(*) AS branches, sum(dep * apy) / NULLIF(sum(dep), 0) AS weighted_apy
FROM b JOIN a USING (acct_nbr_rt) GROUP BY 1, 2
