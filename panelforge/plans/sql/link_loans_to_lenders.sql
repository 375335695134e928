-- Each application with the crosswalk row it links to (smallest rssd_id among matches).
WITH x AS (
  SELECT activity_year AS year, upper(trim(lei)) AS xl,
         CASE WHEN length(trim(respondent_id)) >= 10 THEN trim(respondent_id) ELSE lpad(trim(respondent_id), 10, '0') END
           || '-' || CAST(agency_code AS VARCHAR) AS xr,
         rssd_id, parent_rssd, top_holder_rssd, respondent_name
  FROM lender_crosswalk
), l AS (
  SELECT row_number() OVER () AS n_, TRY_CAST(trim(activity_year) AS INTEGER) AS year, lei, respondent_id,
         CASE WHEN trim(lei) NOT IN ('', 'NA', 'Exempt') THEN upper(trim(lei)) END AS ul,
         CASE WHEN length(trim(respondent_id)) >= 10 THEN trim(respondent_id) ELSE lpad(trim(respondent_id), 10, '0') END
           || '-' || CAST(TRY_CAST(trim(agency_code) AS INTEGER) AS VARCHAR) AS lr
  FROM loan_applications
), m AS (
  SELECT l.n_, x.rssd_id, x.parent_rssd, x.top_holder_rssd, x.respondent_name,
         row_number() OVER (PARTITION BY l.n_ ORDER BY x.rssd_id NULLS LAST, x.respondent_name NULLS FIRST, x.xr NULLS FIRST, x.xl NULLS FIRST, x.parent_rssd NULLS FIRST, x.top_holder_rssd NULLS FIRST) AS rn
  FROM l JOIN x ON l.year = x.year AND ((l.ul IS NOT NULL AND l.ul = x.xl) OR (l.ul IS NULL AND l.lr = x.xr))
)
SELECT l.year, l.lei, l.respondent_id, m.rssd_id, m.parent_rssd, m.top_holder_rssd, m.respondent_name,
       m.n_ IS NOT NULL AS matched
FROM l LEFT JOIN (SELECT * FROM m WHERE rn = 1) m ON l.n_ = m.n_
