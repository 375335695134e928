-- Banks of the latest quarter, latest filing each.
WITH latest AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY idrssd, report_date ORDER BY loaded_at DESC) AS rn_ FROM call_schedules
  ) WHERE rn_ = 1
), d AS (SELECT max(trim(report_date)) AS d FROM call_schedules)
SELECT TRY_CAST(trim(idrssd) AS BIGINT) AS id_rssd, CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) AS date,
       coalesce(TRY_CAST(trim(rcfd2170) AS DOUBLE), TRY_CAST(trim(rcon2170) AS DOUBLE)) AS assets, fi_state
FROM latest, d WHERE trim(report_date) = d.d
