-- Applications, originations and originated dollars per year and lender key over all filings.
WITH l AS (
  SELECT TRY_CAST(trim(activity_year) AS INTEGER) AS year,
         CASE WHEN TRY_CAST(trim(activity_year) AS INTEGER) >= 2018 THEN upper(CASE WHEN trim(lei) IN ('', 'NA', 'na', 'Exempt') THEN NULL ELSE trim(lei) END)
              ELSE CASE WHEN length(trim(respondent_id)) >= 10 THEN trim(respondent_id) ELSE lpad(trim(respondent_id), 10, '0') END
                   || '-' || CAST(TRY_CAST(trim(agency_code) AS INTEGER) AS VARCHAR) END AS lender_key,
         TRY_CAST(trim(action_taken) AS INTEGER) = 1 AS orig,
         TRY_CAST(trim(loan_amount) AS DOUBLE)
           * CASE WHEN TRY_CAST(trim(activity_year) AS INTEGER) < 2018 THEN 1000 ELSE 1 END AS usd
  FROM loan_applications
)
SELECT year, lender_key, count(*) AS applications, count(*) FILTER (WHERE orig) AS originations,
       coalesce(sum(usd) FILTER (WHERE orig), 0) AS originated_usd
FROM l GROUP BY 1, 2
