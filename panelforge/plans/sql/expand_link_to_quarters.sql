-- Listed-company links expanded to quarter-ends, open links extended to the end of 2024.
WITH lq AS (SELECT CAST(last_day(DATE '1980-03-01' + to_months(3 * i)) AS DATE) AS date FROM range(0, 240) t(i)),
d AS (SELECT DISTINCT * FROM listed_links),
mx AS (SELECT max(dt_end) AS m FROM d),
x AS (
  SELECT d.permco, d.entity, lq.date, CASE WHEN lq.date <= d.dt_end THEN 1 ELSE 0 END AS confirmed,
         coalesce(replace(lower(trim(d.inst_type)), 'comapny', 'company'), '') AS inst_type, d.dt_start
  FROM d, mx, lq
  WHERE lq.date >= d.dt_start
    AND (lq.date <= d.dt_end OR (d.dt_end = mx.m AND lq.date <= greatest(d.dt_end, DATE '2024-12-31')))
)
SELECT permco, entity, date, CAST(confirmed AS INTEGER) AS confirmed, inst_type FROM x
