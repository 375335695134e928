-- Applications and originations per lender and year, legacy ids translated to the LEI that they later got.
WITH x AS (
  SELECT CASE WHEN trim(respondent_id) NOT IN ('', 'NA', 'Exempt') THEN trim(respondent_id) END AS rid,
         agency_code AS ag, activity_year,
         CASE WHEN trim(lei) NOT IN ('', 'NA', 'Exempt') THEN upper(trim(lei)) END AS lei
  FROM lender_crosswalk
), m AS (
  SELECT CASE WHEN length(rid) >= 10 THEN rid ELSE lpad(rid, 10, '0') END || '-' || CAST(ag AS VARCHAR) AS legacy,
         lei, activity_year
  FROM x WHERE rid IS NOT NULL AND ag IS NOT NULL AND lei IS NOT NULL
), best AS (
  SELECT legacy, lei AS mapped FROM m QUALIFY row_number() OVER (PARTITION BY legacy ORDER BY activity_year DESC, lei) = 1
), l AS (
  SELECT TRY_CAST(trim(activity_year) AS INTEGER) AS year,
         CASE WHEN trim(lei) NOT IN ('', 'NA', 'Exempt') THEN upper(trim(lei)) END AS lei,
         CASE WHEN trim(respondent_id) NOT IN ('', 'NA', 'Exempt') THEN
           CASE WHEN length(trim(respondent_id)) >= 10 THEN trim(respondent_id) ELSE lpad(trim(respondent_id), 10, '0') END
         END || '-' || CAST(TRY_CAST(trim(agency_code) AS INTEGER) AS VARCHAR) AS legacy,
         trim(action_taken) = '1' AS originated, TRY_CAST(trim(loan_amount) AS DOUBLE) AS amount
  FROM loan_applications
)
SELECT CASE WHEN year >= 2018 THEN lei ELSE coalesce(mapped, legacy) END AS lender, year,
       count(*) AS applications, count(*) FILTER (originated) AS originations,
       coalesce(sum(amount * CASE WHEN year < 2018 THEN 1000 ELSE 1 END) FILTER (originated), 0) AS originated_usd
FROM l LEFT JOIN best USING (legacy) GROUP BY 1, 2
