-- Originations by top holder (else RSSD) and year, with the number of distinct linked crosswalk lenders.
WITH x AS (
  SELECT activity_year AS year, upper(trim(lei)) AS xl,
         CASE WHEN length(trim(respondent_id)) >= 10 THEN trim(respondent_id) ELSE lpad(trim(respondent_id), 10, '0') END
           || '-' || CAST(agency_code AS VARCHAR) AS xr,
         rssd_id, parent_rssd, top_holder_rssd, respondent_name
  FROM lender_crosswalk
), l AS (
  SELECT row_number() OVER () AS n_, TRY_CAST(trim(activity_year) AS INTEGER) AS year,
         TRY_CAST(trim(loan_amount) AS DOUBLE)
           * CASE WHEN TRY_CAST(trim(activity_year) AS INTEGER) < 2018 THEN 1000 ELSE 1 END AS usd,
         CASE WHEN trim(lei) NOT IN ('', 'NA', 'Exempt') THEN upper(trim(lei)) END AS ul,
         CASE WHEN length(trim(respondent_id)) >= 10 THEN trim(respondent_id) ELSE lpad(trim(respondent_id), 10, '0') END
           || '-' || CAST(TRY_CAST(trim(agency_code) AS INTEGER) AS VARCHAR) AS lr
  FROM loan_applications WHERE TRY_CAST(trim(action_taken) AS INTEGER) = 1
), m AS (
  SELECT l.n_, x.*, row_number() OVER (PARTITION BY l.n_ ORDER BY x.rssd_id NULLS LAST, x.respondent_name NULLS FIRST, x.xr NULLS FIRST, x.xl NULLS FIRST, x.parent_rssd NULLS FIRST, x.top_holder_rssd NULLS FIRST) AS rn
  FROM l JOIN x ON l.year = x.year AND ((l.ul IS NOT NULL AND l.ul = x.xl) OR (l.ul IS NULL AND l.lr = x.xr))
), j AS (
  SELECT l.year, l.usd, coalesce(m.top_holder_rssd, m.rssd_id) AS holder,
         CASE WHEN m.n_ IS NOT NULL THEN (m.xr, m.xl, m.rssd_id) END AS lender
  FROM l LEFT JOIN (SELECT * FROM m WHERE rn = 1) m ON l.n_ = m.n_
)
SELECT year, holder, count(*) AS loans, coalesce(sum(usd), 0) AS volume_usd, count(DISTINCT lender) AS lenders
FROM j GROUP BY year, holder
