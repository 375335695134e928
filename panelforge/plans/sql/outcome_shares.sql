-- Shares of outcomes 1-5 per lender type plus All, 2010-2016 purchase and refinance applications.
WITH l AS (
  SELECT CASE WHEN TRY_CAST(trim(agency_code) AS INTEGER) IN (1, 2, 3, 5, 9) THEN 'Bank'
              WHEN TRY_CAST(trim(agency_code) AS INTEGER) = 7 THEN 'Nonbank_NonFT'
              ELSE 'Other' END AS lender_type,
         TRY_CAST(trim(action_taken) AS INTEGER) AS action_taken
  FROM loan_applications
  WHERE TRY_CAST(trim(activity_year) AS INTEGER) BETWEEN 2010 AND 2016
    AND TRY_CAST(trim(action_taken) AS INTEGER) BETWEEN 1 AND 5
    AND (trim(loan_purpose) IN ('1', '3', '31', '32') OR lower(trim(loan_purpose)) IN ('home purchase', 'refinancing'))
), a AS (SELECT * FROM l UNION ALL SELECT 'All', action_taken FROM l),
c AS (SELECT lender_type, action_taken, count(*) AS n FROM a GROUP BY 1, 2)
SELECT lender_type, action_taken, n, n / sum(n) OVER (PARTITION BY lender_type) AS share FROM c
