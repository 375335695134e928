-- Filers and summed assets, deposits and equity per quarter and filing type.
WITH latest AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY idrssd, report_date ORDER BY loaded_at DESC) AS rn_ FROM call_schedules
  ) WHERE rn_ = 1
)
SELECT CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) AS date, filing_type,
       count(DISTINCT idrssd) AS filers,
       sum(coalesce(TRY_CAST(trim(rcfd2170) AS DOUBLE), TRY_CAST(trim(rcon2170) AS DOUBLE))) AS assets,
       sum(TRY_CAST(trim(rcon2200) AS DOUBLE) + coalesce(TRY_CAST(trim(rcfn2200) AS DOUBLE), 0)) AS deposits,
       sum(coalesce(TRY_CAST(trim(rcfd3210) AS DOUBLE), TRY_CAST(trim(rcon3210) AS DOUBLE))) AS equity
FROM latest GROUP BY 1, 2
