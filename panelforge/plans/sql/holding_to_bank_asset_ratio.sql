-- Per year, Q4 holding-company assets over Q4 bank assets, graded against 0.5-1.6.
WITH h AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY rssd9001, rssd9999 ORDER BY TRY_CAST(trim(bhck2170) AS DOUBLE) DESC,
      -- equal assets: larger remaining values win, column by column, NULL losing
      bhck2170 DESC NULLS LAST, bhck3210 DESC NULLS LAST, bhckg105 DESC NULLS LAST, bhck2122 DESC NULLS LAST, bhck2123 DESC NULLS LAST, bhdm6631 DESC NULLS LAST, bhdm6636 DESC NULLS LAST, bhfn6631 DESC NULLS LAST, bhfn6636 DESC NULLS LAST, bhck4107 DESC NULLS LAST, bhck4073 DESC NULLS LAST, bhck4074 DESC NULLS LAST, bhck4340 DESC NULLS LAST, bhbc4340 DESC NULLS LAST, bhck4230 DESC NULLS LAST) AS rn_
    FROM (SELECT DISTINCT * FROM holding_filings WHERE TRY_CAST(trim(bhck2170) AS DOUBLE) IS NOT NULL)
  ) WHERE rn_ = 1
), latest AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY idrssd, report_date ORDER BY loaded_at DESC) AS rn_ FROM call_schedules
  ) WHERE rn_ = 1
),
hy AS (
  SELECT year(CAST(try_strptime(trim(rssd9999), '%Y%m%d') AS DATE)) AS year, sum(TRY_CAST(trim(bhck2170) AS DOUBLE)) AS holding_assets
  FROM h WHERE month(CAST(try_strptime(trim(rssd9999), '%Y%m%d') AS DATE)) = 12 GROUP BY 1
), by_ AS (
  SELECT year(CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE)) AS year,
         sum(coalesce(TRY_CAST(trim(rcfd2170) AS DOUBLE), TRY_CAST(trim(rcon2170) AS DOUBLE))) AS bank_assets
  FROM latest WHERE month(CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE)) = 12 GROUP BY 1
)
SELECT year, holding_assets, bank_assets, holding_assets / NULLIF(bank_assets, 0) AS ratio,
       CASE WHEN holding_assets / NULLIF(bank_assets, 0) BETWEEN 0.5 AND 1.6 THEN 'ok' ELSE 'fail' END AS status
FROM hy JOIN by_ USING (year)
