-- Largest controlled bank per parent and quarter-end, else the parent itself if it filed.
WITH RECURSIVE q AS (SELECT CAST(last_day(DATE '2001-03-01' + to_months(3 * i)) AS DATE) AS date FROM range(0, 96) t(i)), e AS (
  SELECT DISTINCT id_rssd_parent AS parent, id_rssd_offspring AS child, q.date
  FROM ownership_links JOIN q
    ON q.date BETWEEN CAST(try_strptime(dt_start, '%Y%m%d') AS DATE) AND CAST(try_strptime(dt_end, '%Y%m%d') AS DATE)
  WHERE ctrl_ind = 1 AND id_rssd_parent IS NOT NULL AND id_rssd_offspring IS NOT NULL
), r(root, date, sub, depth) AS (
  SELECT parent, date, child, 1 FROM e
  UNION
  SELECT r.root, r.date, e.child, r.depth + 1 FROM r JOIN e ON r.sub = e.parent AND r.date = e.date WHERE r.depth < 40
), b AS (
  SELECT TRY_CAST(trim(idrssd) AS BIGINT) AS id, CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) AS date,
         coalesce(TRY_CAST(trim(rcfd2170) AS DOUBLE), TRY_CAST(trim(rcon2170) AS DOUBLE)) AS assets,
         coalesce(TRY_CAST(trim(rcfd3210) AS DOUBLE), TRY_CAST(trim(rcon3210) AS DOUBLE)) AS equity
  FROM (SELECT *, row_number() OVER (PARTITION BY idrssd, report_date ORDER BY loaded_at DESC) AS rn_ FROM call_schedules)
  WHERE rn_ = 1
),
c AS (SELECT DISTINCT root, date, sub FROM r),
k AS (SELECT DISTINCT root, date FROM c),
cand AS (
  SELECT c.root, c.date, c.sub, b.assets, b.equity,
         row_number() OVER (PARTITION BY c.root, c.date ORDER BY b.assets DESC, c.sub) AS rn
  FROM c JOIN b ON b.id = c.sub AND b.date = c.date WHERE b.assets IS NOT NULL
)
SELECT k.root, k.date,
       CASE WHEN cand.sub IS NOT NULL THEN cand.sub WHEN own.id IS NOT NULL THEN k.root END AS lead_rssd,
       CASE WHEN cand.sub IS NOT NULL THEN cand.assets ELSE own.assets END AS lead_assets,
       CASE WHEN cand.sub IS NOT NULL THEN cand.equity ELSE own.equity END AS lead_equity
FROM k LEFT JOIN cand ON cand.root = k.root AND cand.date = k.date AND cand.rn = 1
LEFT JOIN b own ON own.id = k.root AND own.date = k.date
