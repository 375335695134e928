-- System-wide holding-company assets in trillions and percentages of missing values, against their limits.
WITH h AS (
  SELECT rssd9001, rssd9999, TRY_CAST(trim(bhck2170) AS DOUBLE) AS assets,
         coalesce(TRY_CAST(trim(bhckg105) AS DOUBLE), TRY_CAST(trim(bhck3210) AS DOUBLE)) AS equity,
         CAST(substr(trim(rssd9999), 1, 4) AS INTEGER) AS year
  FROM holding_filings WHERE TRY_CAST(trim(bhck2170) AS DOUBLE) IS NOT NULL
), v AS (
  SELECT 'system_assets' AS "check", year, sum(assets) / 1e9 AS value, 0.5 AS lo, 80 AS hi
  FROM (SELECT rssd9001, year, max(assets) AS assets FROM h WHERE substr(trim(rssd9999), 5, 2) = '12' GROUP BY 1, 2)
  GROUP BY year
  UNION ALL
  SELECT 'missing_equity', year, 100.0 * count(*) FILTER (equity IS NULL) / count(*), 0, 5 FROM h GROUP BY year
  UNION ALL
  SELECT 'missing_rssd', year(datesurveyed),
         100.0 * count(*) FILTER (accountnumber IS NULL OR accountnumber NOT IN
           (SELECT acct_nbr FROM rate_setters WHERE rssd_id IS NOT NULL AND acct_nbr IS NOT NULL)) / count(*), 0, 10
  FROM rate_quotes GROUP BY year(datesurveyed)
)
SELECT "check", CAST(year AS INTEGER) AS year, CAST(value AS DOUBLE) AS value,
       CASE WHEN value BETWEEN lo AND hi THEN 'ok' ELSE 'warn' END AS status
FROM v
