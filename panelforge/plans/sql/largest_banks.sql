-- Ten largest banks by assets at the latest report date.
WITH latest AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY idrssd, report_date ORDER BY loaded_at DESC) AS rn_ FROM call_schedules
  ) WHERE rn_ = 1
), d AS (SELECT max(trim(report_date)) AS d FROM call_schedules),
v AS (
  SELECT TRY_CAST(trim(idrssd) AS BIGINT) AS id_rssd, trim(fi_name) AS nm_lgl,
         coalesce(TRY_CAST(trim(rcfd2170) AS DOUBLE), TRY_CAST(trim(rcon2170) AS DOUBLE)) AS assets
  FROM latest, d WHERE trim(report_date) = d.d
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY assets DESC NULLS LAST, id_rssd) AS INTEGER) AS rank, id_rssd, nm_lgl, assets FROM v
) WHERE rank <= 10
