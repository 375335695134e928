-- Branches, deposits and institution assets by year and county.
WITH d AS (
  SELECT DISTINCT * FROM branch_deposits
), r AS (
  SELECT year, lpad(trim(stcntybr), 5, '0') AS unit, uninumbr, cert,
         CAST(TRY_CAST(trim(replace(depsumbr, ',', '')) AS BIGINT) AS DOUBLE) AS dep,
         CAST(TRY_CAST(trim(replace(asset, ',', '')) AS BIGINT) AS DOUBLE) AS asset
  FROM d
), ia AS (SELECT year, cert, max(asset) AS a FROM r GROUP BY 1, 2),
m AS (SELECT DISTINCT year, unit, cert FROM r),
s AS (SELECT year, unit, count(DISTINCT uninumbr) AS branches, sum(dep) AS deposits FROM r GROUP BY 1, 2),
a AS (SELECT m.year, m.unit, sum(ia.a) AS assets FROM m JOIN ia USING (year, cert) GROUP BY 1, 2)
SELECT s.year, s.unit, s.branches, s.deposits, a.assets
FROM s LEFT JOIN a ON s.year IS NOT DISTINCT FROM a.year AND s.unit IS NOT DISTINCT FROM a.unit
