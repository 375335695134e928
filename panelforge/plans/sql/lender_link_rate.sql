-- Share of applications linked to a crosswalk lender per year, graded against 80% (LEI years) or 70%.
WITH x AS (
  SELECT DISTINCT activity_year AS year, upper(trim(lei)) AS xl,
         CASE WHEN length(trim(respondent_id)) >= 10 THEN trim(respondent_id) ELSE lpad(trim(respondent_id), 10, '0') END
           || '-' || CAST(agency_code AS VARCHAR) AS xr
  FROM lender_crosswalk
), l AS (
  SELECT row_number() OVER () AS n_, TRY_CAST(trim(activity_year) AS INTEGER) AS year,
         CASE WHEN trim(lei) NOT IN ('', 'NA', 'Exempt') THEN upper(trim(lei)) END AS ul,
         CASE WHEN length(trim(respondent_id)) >= 10 THEN trim(respondent_id) ELSE lpad(trim(respondent_id), 10, '0') END
           || '-' || CAST(TRY_CAST(trim(agency_code) AS INTEGER) AS VARCHAR) AS lr
  FROM loan_applications
), hit AS (
  SELECT DISTINCT l.n_ FROM l JOIN x
    ON l.year = x.year AND ((l.ul IS NOT NULL AND l.ul = x.xl) OR (l.ul IS NULL AND l.lr = x.xr))
), g AS (
  SELECT year, count(*) AS loans, count(hit.n_) AS matched FROM l LEFT JOIN hit USING (n_) GROUP BY year
)
SELECT year, loans, matched, 100.0 * matched / loans AS pct,
       CASE WHEN year >= 2018 THEN 80 ELSE 70 END AS floor,
       CASE WHEN 100.0 * matched / loans >= CASE WHEN year >= 2018 THEN 80 ELSE 70 END THEN 'ok' ELSE 'fail' END AS status
FROM g
