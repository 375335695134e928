-- Holding assets minus summed assets of directly controlled banks that filed that quarter.
WITH h AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY rssd9001, rssd9999 ORDER BY TRY_CAST(trim(bhck2170) AS DOUBLE) DESC,
      -- equal assets: larger remaining values win, column by column, NULL losing
      bhck2170 DESC NULLS LAST, bhck3210 DESC NULLS LAST, bhckg105 DESC NULLS LAST, bhck2122 DESC NULLS LAST, bhck2123 DESC NULLS LAST, bhdm6631 DESC NULLS LAST, bhdm6636 DESC NULLS LAST, bhfn6631 DESC NULLS LAST, bhfn6636 DESC NULLS LAST, bhck4107 DESC NULLS LAST, bhck4073 DESC NULLS LAST, bhck4074 DESC NULLS LAST, bhck4340 DESC NULLS LAST, bhbc4340 DESC NULLS LAST, bhck4230 DESC NULLS LAST) AS rn_
    FROM (SELECT DISTINCT * FROM holding_filings WHERE TRY_CAST(trim(bhck2170) AS DOUBLE) IS NOT NULL)
  ) WHERE rn_ = 1
), latest AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY idrssd, report_date ORDER BY loaded_at DESC) AS rn_ FROM call_schedules
  ) WHERE rn_ = 1
),
ha AS (
  SELECT TRY_CAST(trim(rssd9001) AS BIGINT) AS id_rssd, CAST(try_strptime(trim(rssd9999), '%Y%m%d') AS DATE) AS date,
         TRY_CAST(trim(bhck2170) AS DOUBLE) AS holding_assets
  FROM h
), e AS (
  SELECT id_rssd_parent AS parent, id_rssd_offspring AS child,
         CAST(try_strptime(dt_start, '%Y%m%d') AS DATE) AS s, CAST(try_strptime(dt_end, '%Y%m%d') AS DATE) AS t
  FROM ownership_links WHERE ctrl_ind = 1 AND id_rssd_parent IS NOT NULL AND id_rssd_offspring IS NOT NULL
), b AS (
  SELECT TRY_CAST(trim(idrssd) AS BIGINT) AS child, CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) AS date,
         coalesce(TRY_CAST(trim(rcfd2170) AS DOUBLE), TRY_CAST(trim(rcon2170) AS DOUBLE)) AS assets
  FROM latest
), d AS (
  SELECT DISTINCT ha.id_rssd, ha.date, e.child FROM ha JOIN e ON ha.id_rssd = e.parent AND ha.date BETWEEN e.s AND e.t
), p AS (
  SELECT d.id_rssd, d.date, count(*) AS banks, coalesce(sum(b.assets), 0) AS bank_assets
  FROM d JOIN b ON d.child = b.child AND d.date = b.date GROUP BY 1, 2
)
SELECT ha.id_rssd, ha.date, ha.holding_assets, coalesce(p.banks, 0) AS banks, coalesce(p.bank_assets, 0) AS bank_assets,
       ha.holding_assets - coalesce(p.bank_assets, 0) AS gap
FROM ha LEFT JOIN p ON ha.id_rssd = p.id_rssd AND ha.date = p.date
