-- Count, nulls, min, quartiles, max and mean of loan amount in dollars by year.
WITH l AS (
  SELECT TRY_CAST(trim(activity_year) AS INTEGER) AS year,
         TRY_CAST(trim(loan_amount) AS DOUBLE)
           * CASE WHEN TRY_CAST(trim(activity_year) AS INTEGER) < 2018 THEN 1000 ELSE 1 END AS v
  FROM loan_applications
)
SELECT year, count(*) AS n, count(*) FILTER (WHERE v IS NULL) AS nulls, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
       max(v) AS max, avg(v) AS mean
FROM l GROUP BY year
