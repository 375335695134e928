-- Listed company to holding company, subsidiary count and lead bank per quarter-end, as of 2024-12-31.
WITH RECURSIVE lq AS (SELECT CAST(last_day(DATE '1980-03-01' + to_months(3 * i)) AS DATE) AS date FROM range(0, 240) t(i)),
d AS (SELECT DISTINCT * FROM listed_links),
mx AS (SELECT max(dt_end) AS m FROM d),
x AS (
  SELECT d.permco, d.entity, lq.date, CASE WHEN lq.date <= d.dt_end THEN 1 ELSE 0 END AS confirmed,
         coalesce(replace(lower(trim(d.inst_type)), 'comapny', 'company'), '') AS inst_type, d.dt_start
  FROM d, mx, lq
  WHERE lq.date >= d.dt_start
    AND (lq.date <= d.dt_end OR (d.dt_end = mx.m AND lq.date <= greatest(d.dt_end, DATE '2024-12-31')))
), ch AS (
  SELECT permco, date, entity AS rssd_id, confirmed FROM (
    SELECT *, row_number() OVER (PARTITION BY permco, date
                                 ORDER BY inst_type LIKE '%holding%' DESC, dt_start DESC, entity DESC, confirmed DESC) AS rn
    FROM x) WHERE rn = 1
), e AS (
  SELECT DISTINCT id_rssd_parent AS parent, id_rssd_offspring AS child, q.date
  FROM ownership_links JOIN (SELECT DISTINCT date FROM ch) q
    ON q.date BETWEEN CAST(try_strptime(dt_start, '%Y%m%d') AS DATE) AND CAST(try_strptime(dt_end, '%Y%m%d') AS DATE)
  WHERE ctrl_ind = 1 AND id_rssd_parent IS NOT NULL AND id_rssd_offspring IS NOT NULL
), r(root, date, sub, depth) AS (
  SELECT e.parent, e.date, e.child, 1 FROM e JOIN (SELECT DISTINCT rssd_id, date FROM ch) s ON s.rssd_id = e.parent AND s.date = e.date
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
n AS (SELECT root, date, count(*) AS n_subsidiaries FROM c GROUP BY 1, 2),
cand AS (
  SELECT c.root, c.date, c.sub, b.assets, row_number() OVER (PARTITION BY c.root, c.date ORDER BY b.assets DESC, c.sub) AS rn
  FROM c JOIN b ON b.id = c.sub AND b.date = c.date WHERE b.assets IS NOT NULL
), link AS (
  SELECT ch.permco, ch.date, ch.rssd_id, CAST(ch.confirmed AS INTEGER) AS confirmed,
         coalesce(n.n_subsidiaries, 0) AS n_subsidiaries,
         CASE WHEN cand.sub IS NOT NULL THEN cand.sub WHEN own.id IS NOT NULL THEN ch.rssd_id END AS lead_rssd,
         CASE WHEN cand.sub IS NOT NULL THEN cand.assets ELSE own.assets END AS lead_assets
  FROM ch
  LEFT JOIN n ON n.root = ch.rssd_id AND n.date = ch.date
  LEFT JOIN cand ON cand.root = ch.rssd_id AND cand.date = ch.date AND cand.rn = 1
  LEFT JOIN b own ON own.id = ch.rssd_id AND own.date = ch.date
)
SELECT * FROM link
