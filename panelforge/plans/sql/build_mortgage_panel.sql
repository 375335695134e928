-- Typed mortgage panel: one row per raw record.
WITH c AS (
  SELECT CASE WHEN trim(activity_year) IN ('', 'NA', 'na', 'Exempt') THEN NULL ELSE TRY_CAST(trim(activity_year) AS INTEGER) END AS year,
         CASE WHEN trim(lei) IN ('', 'NA', 'na', 'Exempt') THEN NULL ELSE trim(lei) END AS lei,
         CASE WHEN trim(respondent_id) IN ('', 'NA', 'na', 'Exempt') THEN NULL ELSE trim(respondent_id) END AS rid,
         CASE WHEN trim(agency_code) IN ('', 'NA', 'na', 'Exempt') THEN NULL ELSE trim(agency_code) END AS agency,
         CASE WHEN trim(state_code) IN ('', 'NA', 'na', 'Exempt') THEN NULL ELSE trim(state_code) END AS st,
         CASE WHEN trim(county_code) IN ('', 'NA', 'na', 'Exempt') THEN NULL ELSE trim(county_code) END AS co,
         CASE WHEN trim(action_taken) IN ('', 'NA', 'na', 'Exempt') THEN NULL ELSE trim(action_taken) END AS action_taken,
         CASE WHEN trim(loan_type) IN ('', 'NA', 'na', 'Exempt') THEN NULL ELSE trim(loan_type) END AS loan_type,
         CASE WHEN trim(loan_purpose) IN ('', 'NA', 'na', 'Exempt') THEN NULL ELSE trim(loan_purpose) END AS purpose,
         CASE WHEN trim(purchaser_type) IN ('', 'NA', 'na', 'Exempt') THEN NULL ELSE trim(purchaser_type) END AS purchaser,
         CASE WHEN trim(loan_amount) IN ('', 'NA', 'na', 'Exempt') THEN NULL ELSE trim(loan_amount) END AS amount,
         CASE WHEN trim(income) IN ('', 'NA', 'na', 'Exempt') THEN NULL ELSE trim(income) END AS income
  FROM loan_applications
)
SELECT year,
       CASE WHEN year >= 2018 THEN upper(lei)
            ELSE CASE WHEN length(rid) >= 10 THEN rid ELSE lpad(rid, 10, '0') END || '-' || CAST(TRY_CAST(agency AS INTEGER) AS VARCHAR) END AS lender_key,
       CASE WHEN year >= 2018 THEN co
            WHEN st IS NOT NULL AND co IS NOT NULL THEN
              (CASE WHEN length(st) >= 2 THEN st ELSE lpad(st, 2, '0') END) || (CASE WHEN length(co) >= 3 THEN co ELSE lpad(co, 3, '0') END)
       END AS county_fips,
       TRY_CAST(action_taken AS INTEGER) AS action_taken,
       TRY_CAST(loan_type AS INTEGER) AS loan_type,
       CASE WHEN purpose IN ('31', '32') THEN '3'
            WHEN lower(purpose) = 'home purchase' THEN '1'
            WHEN lower(purpose) = 'home improvement' THEN '2'
            WHEN lower(purpose) = 'refinancing' THEN '3'
            ELSE purpose END AS loan_purpose_h,
       CASE WHEN purchaser IN ('71', '72') THEN '7' ELSE purchaser END AS purchaser_type_h,
       TRY_CAST(amount AS DOUBLE) * CASE WHEN year < 2018 THEN 1000 ELSE 1 END AS loan_amount_usd,
       TRY_CAST(income AS DOUBLE) AS income_k
FROM c
