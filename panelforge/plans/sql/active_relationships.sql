-- Open-ended edges with both ids: max control flag, earliest start, and the parent's current children.
WITH o AS (
  SELECT DISTINCT * FROM ownership_links
  WHERE trim(dt_end) = '99991231' AND id_rssd_parent IS NOT NULL AND id_rssd_offspring IS NOT NULL
), p AS (
  SELECT id_rssd_parent AS parent, id_rssd_offspring AS child, CAST(max(ctrl_ind) AS INTEGER) AS ctrl_ind,
         min(CAST(try_strptime(dt_start, '%Y%m%d') AS DATE)) AS since
  FROM o GROUP BY 1, 2
)
SELECT parent, child, ctrl_ind, since, count(*) OVER (PARTITION BY parent) AS children FROM p
