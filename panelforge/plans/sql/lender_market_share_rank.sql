-- Top 20 lenders by originated dollars in the latest activity year, ties sharing the smaller rank.
WITH yr AS (SELECT max(TRY_CAST(trim(activity_year) AS INTEGER)) AS y FROM loan_applications),
x AS (
  SELECT activity_year AS year, upper(trim(lei)) AS xl,
         CASE WHEN length(trim(respondent_id)) >= 10 THEN trim(respondent_id) ELSE lpad(trim(respondent_id), 10, '0') END
           || '-' || CAST(agency_code AS VARCHAR) AS xr,
         rssd_id, parent_rssd, top_holder_rssd, respondent_name
  FROM lender_crosswalk
), l AS (
  SELECT row_number() OVER () AS n_, TRY_CAST(trim(activity_year) AS INTEGER) AS year,
         CASE WHEN TRY_CAST(trim(activity_year) AS INTEGER) >= 2018 THEN upper(NULLIF(trim(lei), ''))
              ELSE CASE WHEN length(trim(respondent_id)) >= 10 THEN trim(respondent_id) ELSE lpad(trim(respondent_id), 10, '0') END
                   || '-' || CAST(TRY_CAST(trim(agency_code) AS INTEGER) AS VARCHAR) END AS lender_key,
         TRY_CAST(trim(loan_amount) AS DOUBLE)
           * CASE WHEN TRY_CAST(trim(activity_year) AS INTEGER) < 2018 THEN 1000 ELSE 1 END AS usd,
         CASE WHEN trim(lei) NOT IN ('', 'NA', 'Exempt') THEN upper(trim(lei)) END AS ul,
         CASE WHEN length(trim(respondent_id)) >= 10 THEN trim(respondent_id) ELSE lpad(trim(respondent_id), 10, '0') END
           || '-' || CAST(TRY_CAST(trim(agency_code) AS INTEGER) AS VARCHAR) AS lr
  FROM loan_applications, yr
  WHERE TRY_CAST(trim(activity_year) AS INTEGER) = yr.y AND TRY_CAST(trim(action_taken) AS INTEGER) = 1
), m AS (
  SELECT l.n_, x.respondent_name, x.rssd_id, row_number() OVER (PARTITION BY l.n_ ORDER BY x.rssd_id NULLS LAST, x.respondent_name NULLS FIRST, x.xr NULLS FIRST, x.xl NULLS FIRST, x.parent_rssd NULLS FIRST, x.top_holder_rssd NULLS FIRST) AS rn
  FROM l JOIN x ON l.year = x.year AND ((l.ul IS NOT NULL AND l.ul = x.xl) OR (l.ul IS NULL AND l.lr = x.xr))
), v AS (
  SELECT l.lender_key, coalesce(sum(l.usd), 0) AS volume_usd, first(m.respondent_name ORDER BY m.respondent_name IS NULL, m.rssd_id NULLS LAST, m.respondent_name) AS xw_name
  FROM l LEFT JOIN (SELECT * FROM m WHERE rn = 1) m ON l.n_ = m.n_ GROUP BY l.lender_key
), r AS (
  SELECT CAST(rank() OVER (ORDER BY volume_usd DESC) AS INTEGER) AS rank, lender_key,
         coalesce(xw_name, lender_key) AS name, volume_usd, 100.0 * volume_usd / sum(volume_usd) OVER () AS pct
  FROM v
)
SELECT * FROM r WHERE rank <= 20
