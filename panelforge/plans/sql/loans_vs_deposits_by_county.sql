-- Originations against branch deposits per county-year (full outer join, absent sides 0).
WITH l AS (
  SELECT TRY_CAST(trim(activity_year) AS INTEGER) AS year,
         CASE WHEN trim(state_code) IN ('', 'NA', 'na', 'Exempt') THEN NULL ELSE trim(state_code) END AS st,
         CASE WHEN trim(county_code) IN ('', 'NA', 'na', 'Exempt') THEN NULL ELSE trim(county_code) END AS co,
         TRY_CAST(trim(loan_amount) AS DOUBLE)
           * CASE WHEN TRY_CAST(trim(activity_year) AS INTEGER) < 2018 THEN 1000 ELSE 1 END AS usd
  FROM loan_applications WHERE TRY_CAST(trim(action_taken) AS INTEGER) = 1
), la AS (
  SELECT CASE WHEN year >= 2018 THEN co
              WHEN st IS NOT NULL AND co IS NOT NULL THEN lpad(st, CAST(greatest(2, length(st)) AS INTEGER), '0') || lpad(co, CAST(greatest(3, length(co)) AS INTEGER), '0')
         END AS county_fips, year, count(*) AS loans, coalesce(sum(usd), 0) AS volume_usd
  FROM l GROUP BY 1, 2
), da AS (
  SELECT lpad(trim(stcntybr), 5, '0') AS county_fips, year,
         sum(CAST(TRY_CAST(trim(replace(depsumbr, ',', '')) AS BIGINT) AS DOUBLE)) AS deposits_k
  FROM (SELECT DISTINCT * FROM branch_deposits) GROUP BY 1, 2
)
SELECT coalesce(la.county_fips, da.county_fips) AS county_fips, coalesce(la.year, da.year) AS year,
       coalesce(la.loans, 0) AS loans, coalesce(la.volume_usd, 0) AS volume_usd, coalesce(da.deposits_k, 0) AS deposits_k
FROM la FULL OUTER JOIN da ON la.county_fips = da.county_fips AND la.year = da.year
WHERE coalesce(la.county_fips, da.county_fips) IS NOT NULL
