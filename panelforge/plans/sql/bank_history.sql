-- Quarterly assets, equity and net income of the largest bank at the latest report date.
WITH latest AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY idrssd, report_date ORDER BY loaded_at DESC) AS rn_ FROM call_schedules
  ) WHERE rn_ = 1
), d AS (SELECT max(trim(report_date)) AS d FROM call_schedules),
flag AS (
  SELECT trim(idrssd) AS id FROM latest, d WHERE trim(report_date) = d.d
  ORDER BY coalesce(TRY_CAST(trim(rcfd2170) AS DOUBLE), TRY_CAST(trim(rcon2170) AS DOUBLE)) DESC NULLS LAST,
           TRY_CAST(trim(idrssd) AS BIGINT)
  LIMIT 1
)
SELECT CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) AS date,
       coalesce(TRY_CAST(trim(rcfd2170) AS DOUBLE), TRY_CAST(trim(rcon2170) AS DOUBLE)) AS assets,
       coalesce(TRY_CAST(trim(rcfd3210) AS DOUBLE), TRY_CAST(trim(rcon3210) AS DOUBLE)) AS equity,
       TRY_CAST(trim(riad4340) AS DOUBLE) AS ytdnetinc
FROM latest JOIN flag ON trim(latest.idrssd) = flag.id
ORDER BY date
