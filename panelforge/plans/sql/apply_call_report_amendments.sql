-- Latest filing per bank-quarter with the number of distinct filings of that key.
WITH d AS (SELECT DISTINCT * FROM call_schedules),
v AS (SELECT idrssd, report_date, count(*) AS versions FROM d GROUP BY 1, 2),
l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY idrssd, report_date ORDER BY loaded_at DESC) AS rn_ FROM d)
  WHERE rn_ = 1
)
SELECT l.idrssd, l.report_date, l.loaded_at, l.riad4340, l.rcon2170, v.versions
FROM l JOIN v ON l.idrssd = v.idrssd AND l.report_date = v.report_date
