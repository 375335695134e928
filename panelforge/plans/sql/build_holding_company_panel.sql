-- Holding-company quarter panel: consolidated filers, concepts and quarterly flows.
WITH h AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY rssd9001, rssd9999 ORDER BY TRY_CAST(trim(bhck2170) AS DOUBLE) DESC,
      -- equal assets: larger remaining values win, column by column, NULL losing
      bhck2170 DESC NULLS LAST, bhck3210 DESC NULLS LAST, bhckg105 DESC NULLS LAST, bhck2122 DESC NULLS LAST, bhck2123 DESC NULLS LAST, bhdm6631 DESC NULLS LAST, bhdm6636 DESC NULLS LAST, bhfn6631 DESC NULLS LAST, bhfn6636 DESC NULLS LAST, bhck4107 DESC NULLS LAST, bhck4073 DESC NULLS LAST, bhck4074 DESC NULLS LAST, bhck4340 DESC NULLS LAST, bhbc4340 DESC NULLS LAST, bhck4230 DESC NULLS LAST) AS rn_
    FROM (SELECT DISTINCT * FROM holding_filings WHERE TRY_CAST(trim(bhck2170) AS DOUBLE) IS NOT NULL)
  ) WHERE rn_ = 1
), v AS (
  SELECT rssd9001, substr(trim(rssd9999), 1, 4) AS y_, TRY_CAST(trim(rssd9001) AS BIGINT) AS id_rssd,
         CAST(try_strptime(trim(rssd9999), '%Y%m%d') AS DATE) AS date,
         TRY_CAST(trim(bhck2170) AS DOUBLE) AS assets,
         coalesce(TRY_CAST(trim(bhckg105) AS DOUBLE), TRY_CAST(trim(bhck3210) AS DOUBLE)) AS equity,
         TRY_CAST(trim(bhck2122) AS DOUBLE) AS ln_tot,
         coalesce(TRY_CAST(trim(bhck2122) AS DOUBLE), 0) + coalesce(TRY_CAST(trim(bhck2123) AS DOUBLE), 0) AS ln_tot_gross,
         coalesce(TRY_CAST(trim(bhdm6631) AS DOUBLE), 0) + coalesce(TRY_CAST(trim(bhdm6636) AS DOUBLE), 0)
           + coalesce(TRY_CAST(trim(bhfn6631) AS DOUBLE), 0) + coalesce(TRY_CAST(trim(bhfn6636) AS DOUBLE), 0) AS deposits,
         TRY_CAST(trim(bhck4107) AS DOUBLE) AS ytdint_inc,
         TRY_CAST(trim(bhck4073) AS DOUBLE) AS ytdint_exp,
         coalesce(TRY_CAST(trim(bhck4340) AS DOUBLE), TRY_CAST(trim(bhbc4340) AS DOUBLE)) AS ytdnetinc,
         TRY_CAST(trim(bhck4230) AS DOUBLE) AS ytdllprov
  FROM h
)
SELECT id_rssd, date, assets, equity, ln_tot, ln_tot_gross, deposits, ytdint_inc, ytdint_exp, ytdnetinc, ytdllprov,
       ytdint_inc - coalesce(lag(ytdint_inc) OVER w, 0) AS q_int_inc,
       ytdint_exp - coalesce(lag(ytdint_exp) OVER w, 0) AS q_int_exp,
       ytdnetinc - coalesce(lag(ytdnetinc) OVER w, 0) AS q_netinc,
       ytdllprov - coalesce(lag(ytdllprov) OVER w, 0) AS q_llprov
FROM v WINDOW w AS (PARTITION BY rssd9001, y_ ORDER BY date)
