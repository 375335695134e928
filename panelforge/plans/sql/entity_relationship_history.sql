-- Ownership history of the entity on the most edges (ties to the smallest id), on either side.
WITH ids AS (
  SELECT id_rssd_parent AS id FROM ownership_links UNION ALL SELECT id_rssd_offspring FROM ownership_links
), pick AS (
  SELECT id FROM ids WHERE id IS NOT NULL GROUP BY id ORDER BY count(*) DESC, id LIMIT 1
), d AS (SELECT DISTINCT * FROM ownership_links)
SELECT 'parent' AS role, id_rssd_offspring AS other, ctrl_ind,
       CAST(try_strptime(dt_start, '%Y%m%d') AS DATE) AS start, CAST(try_strptime(dt_end, '%Y%m%d') AS DATE) AS "end"
FROM d, pick WHERE d.id_rssd_parent = pick.id
UNION ALL
SELECT 'child', id_rssd_parent, ctrl_ind,
       CAST(try_strptime(dt_start, '%Y%m%d') AS DATE), CAST(try_strptime(dt_end, '%Y%m%d') AS DATE)
FROM d, pick WHERE d.id_rssd_offspring = pick.id
