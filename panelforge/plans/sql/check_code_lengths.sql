-- Length histogram of county and tract codes per year; county must be 5 and tract 11 characters.
WITH p AS (
  SELECT TRY_CAST(trim(activity_year) AS INTEGER) AS year,
         CASE WHEN trim(state_code) <> 'NA' THEN trim(state_code) END AS st,
         CASE WHEN trim(county_code) <> 'NA' THEN trim(county_code) END AS co,
         CASE WHEN trim(census_tract) <> 'NA' THEN trim(census_tract) END AS tr
  FROM loan_applications
), c AS (
  SELECT year,
         CASE WHEN year >= 2018 THEN co
              ELSE lpad(st, CAST(greatest(2, length(st)) AS INTEGER), '0') || lpad(co, CAST(greatest(3, length(co)) AS INTEGER), '0') END AS county_fips,
         CASE WHEN year >= 2018 THEN tr
              ELSE lpad(st, CAST(greatest(2, length(st)) AS INTEGER), '0') || lpad(co, CAST(greatest(3, length(co)) AS INTEGER), '0')
                   || lpad(replace(tr, '.', ''), CAST(greatest(6, length(replace(tr, '.', ''))) AS INTEGER), '0') END AS tract_fips
  FROM p
), l AS (
  SELECT year, 'county_fips' AS variable, county_fips AS code FROM c
  UNION ALL SELECT year, 'tract_fips', tract_fips FROM c
)
SELECT year, variable, len AS length, count(*) AS n,
       CASE WHEN len = CASE WHEN variable = 'county_fips' THEN 5 ELSE 11 END THEN 'ok' ELSE 'bad' END AS status
FROM (SELECT year, variable, CAST(length(code) AS INTEGER) AS len FROM l WHERE code IS NOT NULL)
GROUP BY year, variable, len
