-- Consolidated holding-company quarters with the covering listed-company id (latest start, then smallest permco).
WITH h AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY rssd9001, rssd9999 ORDER BY TRY_CAST(trim(bhck2170) AS DOUBLE) DESC,
      -- equal assets: larger remaining values win, column by column, NULL losing
      bhck2170 DESC NULLS LAST, bhck3210 DESC NULLS LAST, bhckg105 DESC NULLS LAST, bhck2122 DESC NULLS LAST, bhck2123 DESC NULLS LAST, bhdm6631 DESC NULLS LAST, bhdm6636 DESC NULLS LAST, bhfn6631 DESC NULLS LAST, bhfn6636 DESC NULLS LAST, bhck4107 DESC NULLS LAST, bhck4073 DESC NULLS LAST, bhck4074 DESC NULLS LAST, bhck4340 DESC NULLS LAST, bhbc4340 DESC NULLS LAST, bhck4230 DESC NULLS LAST) AS rn_
    FROM (SELECT DISTINCT * FROM holding_filings WHERE TRY_CAST(trim(bhck2170) AS DOUBLE) IS NOT NULL)
  ) WHERE rn_ = 1
),
ha AS (
  SELECT TRY_CAST(trim(rssd9001) AS BIGINT) AS id_rssd, CAST(try_strptime(trim(rssd9999), '%Y%m%d') AS DATE) AS date,
         TRY_CAST(trim(bhck2170) AS DOUBLE) AS assets
  FROM h
), c AS (
  SELECT ha.*, l.permco, row_number() OVER (PARTITION BY ha.id_rssd, ha.date ORDER BY l.dt_start DESC NULLS LAST, l.permco) AS rn
  FROM ha LEFT JOIN listed_links l ON l.entity = ha.id_rssd AND ha.date BETWEEN l.dt_start AND l.dt_end
)
SELECT id_rssd, date, assets, permco FROM c WHERE rn = 1
