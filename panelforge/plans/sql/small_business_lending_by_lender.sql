-- Small-business loans per named lender, county and year: every county total beside every transmittal of its filer.
WITH d AS (
  SELECT trim(substr(line, 1, 5)) AS table_id, trim(substr(line, 6, 10)) AS rid, trim(substr(line, 16, 1)) AS ag,
         TRY_CAST(trim(substr(line, 17, 4)) AS INTEGER) AS activity_year,
         trim(substr(line, 23, 2)) AS st, trim(substr(line, 25, 3)) AS co,
         TRY_CAST(trim(substr(line, 46, 10)) AS BIGINT) AS v1, TRY_CAST(trim(substr(line, 56, 10)) AS BIGINT) AS v2,
         TRY_CAST(trim(substr(line, 66, 10)) AS BIGINT) AS v3, TRY_CAST(trim(substr(line, 76, 10)) AS BIGINT) AS v4,
         TRY_CAST(trim(substr(line, 86, 10)) AS BIGINT) AS v5, TRY_CAST(trim(substr(line, 96, 10)) AS BIGINT) AS v6
  FROM lender_lines WHERE file_name LIKE '%discl.dat' AND trim(substr(line, 43, 3)) = '040'
), t AS (
  SELECT trim(substr(line, 1, 10)) AS rid, trim(substr(line, 11, 1)) AS ag,
         TRY_CAST(trim(substr(line, 12, 4)) AS INTEGER) AS activity_year,
         trim(substr(line, 16, 30)) AS respondent_name, TRY_CAST(trim(substr(line, 133, 10)) AS BIGINT) AS rssdid
  FROM lender_lines WHERE file_name LIKE '%trans.dat'
)
SELECT table_id, activity_year, respondent_name, rssdid, CASE WHEN st <> '' AND co <> '' THEN st || co END AS county_fips,
       CAST(sum(v1 + v3 + v5) AS BIGINT) AS loans, CAST(sum(v2 + v4 + v6) AS BIGINT) AS amount_k
FROM d JOIN t USING (rid, ag, activity_year) GROUP BY 1, 2, 3, 4, 5
