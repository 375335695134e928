-- Denial rate by year and race-ethnicity group, decided conventional first-lien owner-occupied loans.
WITH l AS (
  SELECT TRY_CAST(trim(activity_year) AS INTEGER) AS year,
         TRY_CAST(trim(action_taken) AS INTEGER) AS a,
         trim(applicant_ethnicity_1) AS eth,
         trim(applicant_race_1) AS r1,
         (applicant_race_2 IS NULL OR trim(applicant_race_2) = '') AS single
  FROM loan_applications
  WHERE TRY_CAST(trim(action_taken) AS INTEGER) IN (1, 2, 3)
    AND TRY_CAST(trim(loan_type) AS INTEGER) = 1
    AND TRY_CAST(trim(lien_status) AS INTEGER) = 1
    AND TRY_CAST(trim(occupancy_type) AS INTEGER) = 1
), g AS (
  SELECT year, a,
         CASE WHEN single AND eth IN ('1', '11', '12', '13', '14') AND r1 = '5' THEN 'Hispanic White'
              WHEN single AND eth = '2' AND r1 = '5' THEN 'Non-Hispanic White'
              WHEN single AND eth IS NOT NULL AND r1 = '2' THEN 'Asian'
              WHEN single AND eth IS NOT NULL AND r1 = '3' THEN 'Black'
              WHEN single AND r1 IN ('1', '4') THEN 'Other minority'
              WHEN eth = '3' THEN 'Joint'
              ELSE 'Missing' END AS race_group
  FROM l
)
SELECT year, race_group, count(*) AS decided, count(*) FILTER (WHERE a = 3) AS denied,
       100.0 * count(*) FILTER (WHERE a = 3) / count(*) AS denial_pct
FROM g GROUP BY year, race_group
