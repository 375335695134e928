-- Per activity year, the raw columns holding any non-blank value and those entirely empty.
WITH f AS (
  SELECT TRY_CAST(trim(activity_year) AS INTEGER) AS year,
         coalesce(bool_or(trim(action_taken) <> ''), false) AS action_taken,
         coalesce(bool_or(trim(agency_code) <> ''), false) AS agency_code,
         coalesce(bool_or(trim(applicant_ethnicity_1) <> ''), false) AS applicant_ethnicity_1,
         coalesce(bool_or(trim(applicant_race_1) <> ''), false) AS applicant_race_1,
         coalesce(bool_or(trim(applicant_race_2) <> ''), false) AS applicant_race_2,
         coalesce(bool_or(trim(applicant_sex) <> ''), false) AS applicant_sex,
         coalesce(bool_or(trim(census_tract) <> ''), false) AS census_tract,
         coalesce(bool_or(trim(co_applicant_sex) <> ''), false) AS co_applicant_sex,
         coalesce(bool_or(trim(construction_method) <> ''), false) AS construction_method,
         coalesce(bool_or(trim(county_code) <> ''), false) AS county_code,
         coalesce(bool_or(trim(denial_reason_1) <> ''), false) AS denial_reason_1,
         coalesce(bool_or(trim(derived_msa_md) <> ''), false) AS derived_msa_md,
         coalesce(bool_or(trim(income) <> ''), false) AS income,
         coalesce(bool_or(trim(lei) <> ''), false) AS lei,
         coalesce(bool_or(trim(lien_status) <> ''), false) AS lien_status,
         coalesce(bool_or(trim(loan_amount) <> ''), false) AS loan_amount,
         coalesce(bool_or(trim(loan_purpose) <> ''), false) AS loan_purpose,
         coalesce(bool_or(trim(loan_type) <> ''), false) AS loan_type,
         coalesce(bool_or(trim(occupancy_type) <> ''), false) AS occupancy_type,
         coalesce(bool_or(trim(preapproval) <> ''), false) AS preapproval,
         coalesce(bool_or(trim(property_type) <> ''), false) AS property_type,
         coalesce(bool_or(trim(purchaser_type) <> ''), false) AS purchaser_type,
         coalesce(bool_or(trim(respondent_id) <> ''), false) AS respondent_id,
         coalesce(bool_or(trim(state_code) <> ''), false) AS state_code,
         coalesce(bool_or(trim(total_units) <> ''), false) AS total_units
  FROM loan_applications GROUP BY 1
)
SELECT year, list_filter([CASE WHEN action_taken THEN 'action_taken' END, CASE WHEN agency_code THEN 'agency_code' END, CASE WHEN applicant_ethnicity_1 THEN 'applicant_ethnicity_1' END, CASE WHEN applicant_race_1 THEN 'applicant_race_1' END, CASE WHEN applicant_race_2 THEN 'applicant_race_2' END, CASE WHEN applicant_sex THEN 'applicant_sex' END, CASE WHEN census_tract THEN 'census_tract' END, CASE WHEN co_applicant_sex THEN 'co_applicant_sex' END, CASE WHEN construction_method THEN 'construction_method' END, CASE WHEN county_code THEN 'county_code' END, CASE WHEN denial_reason_1 THEN 'denial_reason_1' END, CASE WHEN derived_msa_md THEN 'derived_msa_md' END, CASE WHEN income THEN 'income' END, CASE WHEN lei THEN 'lei' END, CASE WHEN lien_status THEN 'lien_status' END, CASE WHEN loan_amount THEN 'loan_amount' END, CASE WHEN loan_purpose THEN 'loan_purpose' END, CASE WHEN loan_type THEN 'loan_type' END, CASE WHEN occupancy_type THEN 'occupancy_type' END, CASE WHEN preapproval THEN 'preapproval' END, CASE WHEN property_type THEN 'property_type' END, CASE WHEN purchaser_type THEN 'purchaser_type' END, CASE WHEN respondent_id THEN 'respondent_id' END, CASE WHEN state_code THEN 'state_code' END, CASE WHEN total_units THEN 'total_units' END], lambda x: x IS NOT NULL) AS filled,
       list_filter([CASE WHEN NOT action_taken THEN 'action_taken' END, CASE WHEN NOT agency_code THEN 'agency_code' END, CASE WHEN NOT applicant_ethnicity_1 THEN 'applicant_ethnicity_1' END, CASE WHEN NOT applicant_race_1 THEN 'applicant_race_1' END, CASE WHEN NOT applicant_race_2 THEN 'applicant_race_2' END, CASE WHEN NOT applicant_sex THEN 'applicant_sex' END, CASE WHEN NOT census_tract THEN 'census_tract' END, CASE WHEN NOT co_applicant_sex THEN 'co_applicant_sex' END, CASE WHEN NOT construction_method THEN 'construction_method' END, CASE WHEN NOT county_code THEN 'county_code' END, CASE WHEN NOT denial_reason_1 THEN 'denial_reason_1' END, CASE WHEN NOT derived_msa_md THEN 'derived_msa_md' END, CASE WHEN NOT income THEN 'income' END, CASE WHEN NOT lei THEN 'lei' END, CASE WHEN NOT lien_status THEN 'lien_status' END, CASE WHEN NOT loan_amount THEN 'loan_amount' END, CASE WHEN NOT loan_purpose THEN 'loan_purpose' END, CASE WHEN NOT loan_type THEN 'loan_type' END, CASE WHEN NOT occupancy_type THEN 'occupancy_type' END, CASE WHEN NOT preapproval THEN 'preapproval' END, CASE WHEN NOT property_type THEN 'property_type' END, CASE WHEN NOT purchaser_type THEN 'purchaser_type' END, CASE WHEN NOT respondent_id THEN 'respondent_id' END, CASE WHEN NOT state_code THEN 'state_code' END, CASE WHEN NOT total_units THEN 'total_units' END], lambda x: x IS NOT NULL) AS empty
FROM f
