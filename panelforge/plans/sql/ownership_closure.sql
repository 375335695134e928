-- Every controlled subsidiary of every parent at each quarter-end 2001-2024, with the fewest edges as depth.
WITH RECURSIVE q AS (SELECT CAST(last_day(DATE '2001-03-01' + to_months(3 * i)) AS DATE) AS date FROM range(0, 96) t(i)), e AS (
  SELECT DISTINCT id_rssd_parent AS parent, id_rssd_offspring AS child, q.date
  FROM ownership_links JOIN q
    ON q.date BETWEEN CAST(try_strptime(dt_start, '%Y%m%d') AS DATE) AND CAST(try_strptime(dt_end, '%Y%m%d') AS DATE)
  WHERE ctrl_ind = 1 AND id_rssd_parent IS NOT NULL AND id_rssd_offspring IS NOT NULL
), r(root, date, sub, depth) AS (
  SELECT parent, date, child, 1 FROM e
  UNION
  SELECT r.root, r.date, e.child, r.depth + 1 FROM r JOIN e ON r.sub = e.parent AND r.date = e.date WHERE r.depth < 40
)
SELECT root, date, sub AS subsidiary, CAST(min(depth) AS INTEGER) AS depth FROM r GROUP BY 1, 2, 3
