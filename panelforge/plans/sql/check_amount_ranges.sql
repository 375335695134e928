-- Minimum, maximum and negative counts of loan dollars and income per year.
WITH v AS (
  SELECT TRY_CAST(trim(activity_year) AS INTEGER) AS year,
         TRY_CAST(trim(loan_amount) AS DOUBLE)
           * CASE WHEN TRY_CAST(trim(activity_year) AS INTEGER) < 2018 THEN 1000 ELSE 1 END AS a,
         TRY_CAST(trim(income) AS DOUBLE) AS i
  FROM loan_applications
), l AS (
  SELECT year, 'loan_amount_usd' AS variable, a AS value FROM v UNION ALL SELECT year, 'income_k', i FROM v
)
SELECT year, variable, min(value) AS min, max(value) AS max, count(*) FILTER (WHERE value < 0) AS negatives,
       CASE WHEN count(*) FILTER (WHERE value < 0) > 0 THEN 'warn' ELSE 'ok' END AS status
FROM l GROUP BY 1, 2
