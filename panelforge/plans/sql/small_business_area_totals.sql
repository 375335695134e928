-- Small-business and farm loans of the nation, each state and each census tract per year.
WITH r AS (
  SELECT trim(substr(line, 1, 5)) AS table_id, TRY_CAST(trim(substr(line, 6, 4)) AS INTEGER) AS activity_year,
         trim(substr(line, 12, 2)) AS st, trim(substr(line, 14, 3)) AS co, trim(substr(line, 22, 7)) AS tract,
         trim(substr(line, 34, 3)) AS lvl,
         TRY_CAST(trim(substr(line, 37, 10)) AS BIGINT) AS v1, TRY_CAST(trim(substr(line, 47, 10)) AS BIGINT) AS v2,
         TRY_CAST(trim(substr(line, 57, 10)) AS BIGINT) AS v3, TRY_CAST(trim(substr(line, 67, 10)) AS BIGINT) AS v4,
         TRY_CAST(trim(substr(line, 77, 10)) AS BIGINT) AS v5, TRY_CAST(trim(substr(line, 87, 10)) AS BIGINT) AS v6,
         TRY_CAST(trim(substr(line, 97, 10)) AS BIGINT) AS v7, TRY_CAST(trim(substr(line, 107, 10)) AS BIGINT) AS v8
  FROM small_business_lines WHERE trim(substr(line, 1, 5)) IN ('A1-1', 'A2-1')
), a AS (
  SELECT *, 'nation' AS level, 'US' AS area FROM r WHERE lvl = '200'
  UNION ALL SELECT *, 'state', st FROM r WHERE lvl = '200' AND st <> '' AND co <> ''
  UNION ALL SELECT *, 'tract', st || co || lpad(replace(tract, '.', ''), 6, '0') FROM r
  WHERE lvl = '' AND tract <> '' AND st <> '' AND co <> ''
)
SELECT table_id, activity_year, level, area, CAST(sum(v1 + v3 + v5) AS BIGINT) AS loans,
       CAST(sum(v2 + v4 + v6) AS BIGINT) AS amount_k, CAST(sum(v7) AS BIGINT) AS small_firm_loans,
       CAST(sum(v8) AS BIGINT) AS small_firm_amount_k
FROM a GROUP BY 1, 2, 3, 4
