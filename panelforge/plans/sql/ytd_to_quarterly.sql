-- Quarterly flows of five year-to-date income items per bank and quarter.
WITH latest AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY idrssd, report_date ORDER BY loaded_at DESC) AS rn_ FROM call_schedules
  ) WHERE rn_ = 1
), v AS (
  SELECT idrssd, substr(trim(report_date), 1, 4) AS y_, TRY_CAST(trim(idrssd) AS BIGINT) AS id_rssd,
         CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) AS date,
         TRY_CAST(trim(riad4107) AS DOUBLE) AS a, TRY_CAST(trim(riad4073) AS DOUBLE) AS b,
         TRY_CAST(trim(riad4074) AS DOUBLE) AS c, TRY_CAST(trim(riad4340) AS DOUBLE) AS d,
         TRY_CAST(trim(riad4230) AS DOUBLE) AS e
  FROM latest
)
SELECT id_rssd, date,
       a - coalesce(lag(a) OVER w, 0) AS q_4107, b - coalesce(lag(b) OVER w, 0) AS q_4073,
       c - coalesce(lag(c) OVER w, 0) AS q_4074, d - coalesce(lag(d) OVER w, 0) AS q_4340,
       e - coalesce(lag(e) OVER w, 0) AS q_4230
FROM v WINDOW w AS (PARTITION BY idrssd, y_ ORDER BY date)
