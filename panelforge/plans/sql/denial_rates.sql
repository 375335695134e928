-- Denial rate and sold-to-GSE rate by year and loan type.
WITH l AS (
  SELECT TRY_CAST(trim(activity_year) AS INTEGER) AS year,
         TRY_CAST(trim(loan_type) AS INTEGER) AS loan_type,
         TRY_CAST(trim(action_taken) AS INTEGER) AS a,
         TRY_CAST(trim(purchaser_type) AS INTEGER) AS p
  FROM loan_applications
), g AS (
  SELECT year, loan_type,
         count(*) FILTER (WHERE a IN (1, 2, 3)) AS decided,
         count(*) FILTER (WHERE a = 3) AS denials,
         count(*) FILTER (WHERE a = 1) AS originated,
         count(*) FILTER (WHERE a = 1 AND p IN (1, 3)) AS gse
  FROM l GROUP BY year, loan_type
)
SELECT year, loan_type, decided,
       round(100.0 * denials / NULLIF(decided, 0), 1) AS denial_pct,
       originated,
       round(100.0 * gse / NULLIF(originated, 0), 1) AS gse_pct
FROM g
