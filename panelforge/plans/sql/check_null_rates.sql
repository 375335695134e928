-- Missing share (NULL, blank or NA) of key mortgage columns per year against a 5% limit.
WITH g AS (
  SELECT TRY_CAST(trim(activity_year) AS INTEGER) AS year, count(*) AS rows,
         count(*) FILTER (WHERE action_taken IS NULL OR trim(action_taken) = '' OR trim(action_taken) = 'NA') AS m_action_taken,
         count(*) FILTER (WHERE loan_type IS NULL OR trim(loan_type) = '' OR trim(loan_type) = 'NA') AS m_loan_type,
         count(*) FILTER (WHERE loan_purpose IS NULL OR trim(loan_purpose) = '' OR trim(loan_purpose) = 'NA') AS m_loan_purpose,
         count(*) FILTER (WHERE loan_amount IS NULL OR trim(loan_amount) = '' OR trim(loan_amount) = 'NA') AS m_loan_amount,
         count(*) FILTER (WHERE state_code IS NULL OR trim(state_code) = '' OR trim(state_code) = 'NA') AS m_state_code,
         count(*) FILTER (WHERE county_code IS NULL OR trim(county_code) = '' OR trim(county_code) = 'NA') AS m_county_code,
         count(*) FILTER (WHERE census_tract IS NULL OR trim(census_tract) = '' OR trim(census_tract) = 'NA') AS m_census_tract,
         count(*) FILTER (WHERE income IS NULL OR trim(income) = '' OR trim(income) = 'NA') AS m_income
  FROM loan_applications GROUP BY 1
), l AS (
  SELECT year, 'action_taken' AS "column", rows, m_action_taken AS missing FROM g
  UNION ALL SELECT year, 'loan_type' AS "column", rows, m_loan_type AS missing FROM g
  UNION ALL SELECT year, 'loan_purpose' AS "column", rows, m_loan_purpose AS missing FROM g
  UNION ALL SELECT year, 'loan_amount' AS "column", rows, m_loan_amount AS missing FROM g
  UNION ALL SELECT year, 'state_code' AS "column", rows, m_state_code AS missing FROM g
  UNION ALL SELECT year, 'county_code' AS "column", rows, m_county_code AS missing FROM g
  UNION ALL SELECT year, 'census_tract' AS "column", rows, m_census_tract AS missing FROM g
  UNION ALL SELECT year, 'income' AS "column", rows, m_income AS missing FROM g
)
SELECT year, "column", rows, missing, 100.0 * missing / rows AS pct,
       CASE WHEN 100.0 * missing / rows <= 5 THEN 'ok' ELSE 'warn' END AS status
FROM l
