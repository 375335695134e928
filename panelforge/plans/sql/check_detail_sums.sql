-- Tract detail lines summed beside the county total line, per table, year, county and field.
WITH r AS (
  SELECT trim(substr(line, 1, 5)) AS table_id,
         TRY_CAST(trim(substr(line, 6, 4)) AS INTEGER) AS activity_year,
         trim(substr(line, 12, 2)) AS st, trim(substr(line, 14, 3)) AS co, coalesce(trim(substr(line, 17, 5)), '') AS msamd,
         trim(substr(line, 22, 7)) AS tract, coalesce(trim(substr(line, 31, 3)), '') AS income_group,
         coalesce(trim(substr(line, 34, 3)), '') AS report_level,
         TRY_CAST(trim(substr(line, 37, 10)) AS BIGINT) AS v1, TRY_CAST(trim(substr(line, 47, 10)) AS BIGINT) AS v2, TRY_CAST(trim(substr(line, 57, 10)) AS BIGINT) AS v3, TRY_CAST(trim(substr(line, 67, 10)) AS BIGINT) AS v4, TRY_CAST(trim(substr(line, 77, 10)) AS BIGINT) AS v5, TRY_CAST(trim(substr(line, 87, 10)) AS BIGINT) AS v6, TRY_CAST(trim(substr(line, 97, 10)) AS BIGINT) AS v7, TRY_CAST(trim(substr(line, 107, 10)) AS BIGINT) AS v8, 
         1 AS one_
  FROM small_business_lines WHERE trim(substr(line, 1, 5)) IN ('A1-1', 'A2-1')
), p AS (
  SELECT table_id, activity_year,
         CASE WHEN coalesce(st, '') <> '' AND coalesce(co, '') <> '' THEN st || co END AS county_fips,
         CASE WHEN coalesce(tract, '') <> '' THEN (CASE WHEN coalesce(st, '') <> '' AND coalesce(co, '') <> '' THEN st || co END)
              || lpad(replace(tract, '.', ''), 6, '0') END AS tract_fips,
         msamd, income_group, report_level, v1, v2, v3, v4, v5, v6, v7, v8
  FROM r
), l AS (
  SELECT table_id, activity_year, county_fips, report_level, 'v1' AS field, v1 AS value FROM p
  UNION ALL SELECT table_id, activity_year, county_fips, report_level, 'v2' AS field, v2 AS value FROM p
  UNION ALL SELECT table_id, activity_year, county_fips, report_level, 'v3' AS field, v3 AS value FROM p
  UNION ALL SELECT table_id, activity_year, county_fips, report_level, 'v4' AS field, v4 AS value FROM p
  UNION ALL SELECT table_id, activity_year, county_fips, report_level, 'v5' AS field, v5 AS value FROM p
  UNION ALL SELECT table_id, activity_year, county_fips, report_level, 'v6' AS field, v6 AS value FROM p
  UNION ALL SELECT table_id, activity_year, county_fips, report_level, 'v7' AS field, v7 AS value FROM p
  UNION ALL SELECT table_id, activity_year, county_fips, report_level, 'v8' AS field, v8 AS value FROM p
  
), d AS (
  SELECT table_id, activity_year, county_fips, field, sum(value) AS detail_sum FROM l WHERE report_level = '' GROUP BY 1, 2, 3, 4
), t AS (
  SELECT table_id, activity_year, county_fips, field, sum(value) AS total FROM l
  WHERE TRY_CAST(report_level AS INTEGER) = 200 GROUP BY 1, 2, 3, 4
)
SELECT coalesce(d.table_id, t.table_id) AS table_id, coalesce(d.activity_year, t.activity_year) AS activity_year,
       coalesce(d.county_fips, t.county_fips) AS county_fips, coalesce(d.field, t.field) AS field, d.detail_sum, t.total,
       CASE WHEN d.detail_sum = t.total THEN 'ok' ELSE 'fail' END AS status
FROM d FULL OUTER JOIN t
  ON d.table_id IS NOT DISTINCT FROM t.table_id AND d.activity_year IS NOT DISTINCT FROM t.activity_year
 AND d.county_fips IS NOT DISTINCT FROM t.county_fips AND d.field IS NOT DISTINCT FROM t.field
