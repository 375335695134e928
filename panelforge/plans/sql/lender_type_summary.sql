-- Originated purchase and refinance loans 2010-2016 per lender type plus All.
WITH l AS (
  SELECT CASE WHEN TRY_CAST(trim(agency_code) AS INTEGER) IN (1, 2, 3, 5, 9) THEN 'Bank'
              WHEN TRY_CAST(trim(agency_code) AS INTEGER) = 7 THEN 'Nonbank_NonFT'
              ELSE 'Other' END AS lender_type,
         TRY_CAST(trim(income) AS DOUBLE) AS inc,
         TRY_CAST(trim(loan_amount) AS DOUBLE) * 1000 AS usd
  FROM loan_applications
  WHERE TRY_CAST(trim(activity_year) AS INTEGER) BETWEEN 2010 AND 2016
    AND TRY_CAST(trim(action_taken) AS INTEGER) = 1
    AND (trim(loan_purpose) IN ('1', '3', '31', '32') OR lower(trim(loan_purpose)) IN ('home purchase', 'refinancing'))
), r AS (
  SELECT lender_type, CASE WHEN inc > 0 THEN inc END AS income,
         CASE WHEN usd > 0 AND inc > 0 THEN usd / (inc * 1000) END AS lti_raw,
         CASE WHEN usd > 417000 THEN 1.0 ELSE 0.0 END AS jumbo
  FROM l
), b AS (
  SELECT quantile_cont(lti_raw, 0.005) AS lo, quantile_cont(lti_raw, 0.995) AS hi FROM r
), c AS (
  SELECT lender_type, income, jumbo, CASE WHEN lti_raw IS NOT NULL THEN least(greatest(lti_raw, lo), hi) END AS lti FROM r, b
), a AS (
  SELECT * FROM c UNION ALL SELECT 'All', income, jumbo, lti FROM c
)
SELECT lender_type, count(*) AS loans, avg(income) AS mean_income, quantile_cont(income, 0.5) AS median_income,
       avg(lti) AS mean_lti, quantile_cont(lti, 0.5) AS median_lti, avg(jumbo) AS jumbo_share
FROM a GROUP BY lender_type
