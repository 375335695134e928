-- Code counts of 2017 beside 2018 for the key mortgage variables.
WITH l AS (
  SELECT TRY_CAST(trim(activity_year) AS INTEGER) AS year, * EXCLUDE (activity_year)
  FROM loan_applications WHERE TRY_CAST(trim(activity_year) AS INTEGER) IN (2017, 2018)
), u AS (
  SELECT year, 'action_taken' AS variable, trim(action_taken) AS code FROM l
  UNION ALL SELECT year, 'loan_type', trim(loan_type) FROM l
  UNION ALL SELECT year, 'loan_purpose', trim(loan_purpose) FROM l
  UNION ALL SELECT year, 'lien_status', trim(lien_status) FROM l
  UNION ALL SELECT year, 'occupancy_type', trim(occupancy_type) FROM l
  UNION ALL SELECT year, 'purchaser_type', trim(purchaser_type) FROM l
  UNION ALL SELECT year, 'preapproval', trim(preapproval) FROM l
  UNION ALL SELECT year, 'applicant_sex', trim(applicant_sex) FROM l
  UNION ALL SELECT year, 'applicant_race_1', trim(applicant_race_1) FROM l
  UNION ALL SELECT year, 'applicant_ethnicity_1', trim(applicant_ethnicity_1) FROM l
  UNION ALL SELECT year, 'denial_reason_1', trim(denial_reason_1) FROM l
)
SELECT variable, code, count(*) FILTER (WHERE year = 2017) AS count_a, count(*) FILTER (WHERE year = 2018) AS count_b
FROM u GROUP BY variable, code
