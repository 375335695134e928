-- Shares of originated loans with each trait by year.
WITH l AS (
  SELECT TRY_CAST(trim(activity_year) AS INTEGER) AS year,
         CASE WHEN trim(loan_purpose) IN ('31', '32') THEN '3'
              WHEN lower(trim(loan_purpose)) = 'home purchase' THEN '1'
              WHEN lower(trim(loan_purpose)) = 'home improvement' THEN '2'
              WHEN lower(trim(loan_purpose)) = 'refinancing' THEN '3'
              ELSE trim(loan_purpose) END AS purpose,
         TRY_CAST(trim(loan_type) AS INTEGER) AS lt,
         TRY_CAST(trim(occupancy_type) AS INTEGER) AS occ,
         TRY_CAST(trim(applicant_sex) AS INTEGER) AS sex,
         TRY_CAST(trim(co_applicant_sex) AS INTEGER) AS cosex,
         TRY_CAST(trim(applicant_race_1) AS INTEGER) AS race,
         trim(applicant_ethnicity_1) AS eth,
         TRY_CAST(trim(loan_amount) AS DOUBLE)
           * CASE WHEN TRY_CAST(trim(activity_year) AS INTEGER) < 2018 THEN 1000 ELSE 1 END AS usd
  FROM loan_applications WHERE TRY_CAST(trim(action_taken) AS INTEGER) = 1
)
SELECT year, count(*) AS loans,
       avg(CASE WHEN purpose = '1' THEN 1.0 ELSE 0.0 END) AS purchase,
       avg(CASE WHEN purpose = '3' THEN 1.0 ELSE 0.0 END) AS refinance,
       avg(CASE WHEN lt = 1 THEN 1.0 ELSE 0.0 END) AS conventional,
       avg(CASE WHEN lt = 2 THEN 1.0 ELSE 0.0 END) AS fha,
       avg(CASE WHEN occ = 1 THEN 1.0 ELSE 0.0 END) AS owner_occupied,
       avg(CASE WHEN sex = 2 THEN 1.0 ELSE 0.0 END) AS female,
       avg(CASE WHEN cosex = 5 THEN 1.0 ELSE 0.0 END) AS no_coapplicant,
       avg(CASE WHEN race = 3 THEN 1.0 ELSE 0.0 END) AS black,
       avg(CASE WHEN eth IN ('1', '11', '12', '13', '14') THEN 1.0 ELSE 0.0 END) AS hispanic,
       avg(CASE WHEN usd > 417000 THEN 1.0 ELSE 0.0 END) AS jumbo
FROM l GROUP BY year
