-- Herfindahl index of deposits per county-year, firms being certificates.
WITH f AS (
  SELECT lpad(trim(stcntybr), 5, '0') AS county_fips, year, cert,
         CAST(sum(TRY_CAST(trim(replace(depsumbr, ',', '')) AS BIGINT)) AS DOUBLE) AS fd
  FROM (SELECT DISTINCT * FROM branch_deposits)
  WHERE TRY_CAST(trim(replace(depsumbr, ',', '')) AS BIGINT) IS NOT NULL
  GROUP BY 1, 2, 3
), m AS (SELECT county_fips, year, sum(fd) AS deposits, count(*) AS firms FROM f GROUP BY 1, 2)
SELECT f.county_fips, f.year, m.firms, m.deposits, sum((f.fd / m.deposits) * (f.fd / m.deposits)) AS hhi
FROM f JOIN m USING (county_fips, year) WHERE m.deposits > 0
GROUP BY f.county_fips, f.year, m.firms, m.deposits
