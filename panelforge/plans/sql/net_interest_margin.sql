-- Annualized quarterly net interest margin and Q4 year-to-date margin per bank and quarter.
WITH latest AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY idrssd, report_date ORDER BY loaded_at DESC) AS rn_ FROM call_schedules
  ) WHERE rn_ = 1
), v AS (
  SELECT idrssd, substr(trim(report_date), 1, 4) AS y_, TRY_CAST(trim(idrssd) AS BIGINT) AS id_rssd,
         CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) AS date,
         TRY_CAST(trim(riad4074) AS DOUBLE) AS nii,
         coalesce(TRY_CAST(trim(rcfd3368) AS DOUBLE), TRY_CAST(trim(rcon3368) AS DOUBLE)) AS avg_assets
  FROM latest
), f AS (
  SELECT *, nii - coalesce(lag(nii) OVER (PARTITION BY idrssd, y_ ORDER BY date), 0) AS flow FROM v
)
SELECT id_rssd, date,
       CASE WHEN avg_assets > 0 AND flow IS NOT NULL THEN 4 * flow / avg_assets END AS nim,
       CASE WHEN month(date) = 12 THEN nii / NULLIF(avg_assets, 0) END AS nim_ytd
FROM f
