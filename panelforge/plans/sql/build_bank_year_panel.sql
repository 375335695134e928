-- Balance sheet, branches, mortgage lending and deposit rates per bank and year.
WITH f AS (
  SELECT TRY_CAST(trim(idrssd) AS BIGINT) AS id_rssd, CAST(substr(trim(report_date), 1, 4) AS INTEGER) AS year,
         coalesce(TRY_CAST(trim(rcfd2170) AS DOUBLE), TRY_CAST(trim(rcon2170) AS DOUBLE)) AS assets,
         coalesce(TRY_CAST(trim(rcfd3210) AS DOUBLE), TRY_CAST(trim(rcon3210) AS DOUBLE)) AS equity
  FROM call_schedules WHERE substr(trim(report_date), 5, 2) = '12'
  QUALIFY row_number() OVER (PARTITION BY idrssd, report_date ORDER BY loaded_at DESC, assets DESC NULLS LAST,
    equity DESC NULLS LAST) = 1
), b AS (
  SELECT rssdid AS id_rssd, CAST(year AS INTEGER) AS year, count(DISTINCT uninumbr) AS branches,
         CAST(sum(TRY_CAST(replace(trim(depsumbr), ',', '') AS BIGINT)) AS BIGINT) AS deposits_k
  FROM (SELECT DISTINCT * FROM branch_deposits) GROUP BY 1, 2
), x AS (
  SELECT activity_year AS year, rssd_id, upper(trim(lei)) AS xl, agency_code AS ag,
         CASE WHEN length(trim(respondent_id)) >= 10 THEN trim(respondent_id) ELSE lpad(trim(respondent_id), 10, '0') END AS rid
  FROM lender_crosswalk
), k AS (
  SELECT year, 'L' || xl AS key, min(rssd_id) AS id_rssd FROM x WHERE xl IS NOT NULL GROUP BY 1, 2
  UNION ALL
  SELECT year, 'R' || rid || '-' || CAST(ag AS VARCHAR), min(rssd_id) FROM x
  WHERE rid IS NOT NULL AND ag IS NOT NULL GROUP BY 1, 2
), l AS (
  SELECT TRY_CAST(trim(activity_year) AS INTEGER) AS year, TRY_CAST(trim(loan_amount) AS DOUBLE) AS amount,
         CASE WHEN trim(lei) NOT IN ('', 'NA', 'Exempt') THEN 'L' || upper(trim(lei)) ELSE 'R' ||
           CASE WHEN length(trim(respondent_id)) >= 10 THEN trim(respondent_id) ELSE lpad(trim(respondent_id), 10, '0') END
           || '-' || CAST(TRY_CAST(trim(agency_code) AS INTEGER) AS VARCHAR) END AS key
  FROM loan_applications WHERE trim(action_taken) = '1'
), m AS (
  SELECT id_rssd, year, count(*) AS originations,
         sum(amount * CASE WHEN year < 2018 THEN 1000 ELSE 1 END) AS originated_usd
  FROM l JOIN k USING (year, key) GROUP BY 1, 2
), r AS (
  SELECT rssd_id AS id_rssd, CAST(year(datesurveyed) AS INTEGER) AS year, avg(TRY_CAST(trim(apy) AS DOUBLE)) AS mean_apy
  FROM (SELECT DISTINCT * FROM rate_quotes) q
  JOIN (SELECT DISTINCT acct_nbr, rssd_id FROM rate_setters) s ON s.acct_nbr = q.accountnumber GROUP BY 1, 2
)
SELECT id_rssd, year, assets, equity, branches, deposits_k, originations, originated_usd, mean_apy
FROM f FULL JOIN b USING (id_rssd, year) FULL JOIN m USING (id_rssd, year) FULL JOIN r USING (id_rssd, year)
WHERE id_rssd IS NOT NULL
