-- APY range checks per survey year.
WITH q AS (SELECT *, TRY_CAST(trim(apy) AS DOUBLE) AS v FROM rate_quotes),
g AS (
  SELECT year(datesurveyed) AS year, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS null_apy, min(v) AS min_apy,
         max(v) AS max_apy, count(*) FILTER (WHERE v < 0) AS negative, count(*) FILTER (WHERE v > 25) AS above_25,
         count(*) FILTER (WHERE accountnumber IS NULL OR prd_typ_join IS NULL OR datesurveyed IS NULL) AS null_keys
  FROM q GROUP BY 1
)
SELECT *, CASE WHEN negative > 0 OR null_keys > 0 THEN 'error' WHEN above_25 > 0 THEN 'warn' ELSE 'ok' END AS status FROM g
