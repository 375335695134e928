-- Applications, originations and originated dollars by year and harmonized purpose.
WITH l AS (
  SELECT TRY_CAST(trim(activity_year) AS INTEGER) AS year,
         CASE WHEN trim(loan_purpose) IN ('31', '32') THEN '3'
              WHEN lower(trim(loan_purpose)) = 'home purchase' THEN '1'
              WHEN lower(trim(loan_purpose)) = 'home improvement' THEN '2'
              WHEN lower(trim(loan_purpose)) = 'refinancing' THEN '3'
              ELSE trim(loan_purpose) END AS purpose,
         TRY_CAST(trim(action_taken) AS INTEGER) = 1 AS orig,
         TRY_CAST(trim(loan_amount) AS DOUBLE)
           * CASE WHEN TRY_CAST(trim(activity_year) AS INTEGER) < 2018 THEN 1000 ELSE 1 END AS usd
  FROM loan_applications
)
SELECT year, purpose,
       count(*) AS applications,
       count(*) FILTER (WHERE orig) AS originations,
       coalesce(sum(usd) FILTER (WHERE orig), 0) AS originated_usd
FROM l
GROUP BY year, purpose
