-- Typed aggregate rows of tables A1-1 and A2-1 cut from fixed-width lines.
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
)
SELECT * FROM p
