-- Each bank-quarter filer with its open controlling parents and the merger that ended it.
WITH f AS (
  SELECT DISTINCT TRY_CAST(trim(idrssd) AS BIGINT) AS id_rssd, CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) AS date
  FROM call_schedules
), p AS (
  SELECT DISTINCT f.id_rssd, f.date, l.id_rssd_parent AS parent
  FROM f JOIN ownership_links l
    ON l.id_rssd_offspring = f.id_rssd AND l.ctrl_ind = 1 AND trim(l.dt_end) = '99991231'
   AND l.id_rssd_parent IS NOT NULL AND CAST(try_strptime(l.dt_start, '%Y%m%d') AS DATE) <= f.date
), s AS (
  SELECT * FROM p
  UNION ALL
  SELECT f.id_rssd, f.date, NULL FROM f
  WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.id_rssd = f.id_rssd AND p.date = f.date)
)
SELECT s.id_rssd, s.date, s.parent, e.id_rssd_successor AS successor,
       CAST(try_strptime(e.d_dt_trans, '%m/%d/%Y') AS DATE) AS trans_date
FROM s LEFT JOIN (SELECT DISTINCT * FROM mergers) e ON e.id_rssd_predecessor = s.id_rssd
