-- Each loan type's percent of its year's applications.
WITH c AS (
  SELECT TRY_CAST(trim(activity_year) AS INTEGER) AS year,
         TRY_CAST(trim(loan_type) AS INTEGER) AS loan_type, count(*) AS n
  FROM loan_applications GROUP BY 1, 2
)
SELECT year, loan_type, n, 100.0 * n / sum(n) OVER (PARTITION BY year) AS pct FROM c
