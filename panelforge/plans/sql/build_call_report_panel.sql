-- Bank-quarter panel: latest filing per bank-quarter, named concepts and quarterly flows.
WITH latest AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY idrssd, report_date ORDER BY loaded_at DESC) AS rn_ FROM call_schedules
  ) WHERE rn_ = 1
), v AS (
  SELECT idrssd, substr(trim(report_date), 1, 4) AS y_,
         TRY_CAST(trim(idrssd) AS BIGINT) AS id_rssd,
         CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) AS date,
         coalesce(TRY_CAST(trim(rcfd2170) AS DOUBLE), TRY_CAST(trim(rcon2170) AS DOUBLE)) AS assets,
         coalesce(TRY_CAST(trim(rcfd3210) AS DOUBLE), TRY_CAST(trim(rcon3210) AS DOUBLE)) AS equity,
         coalesce(TRY_CAST(trim(rcfd2122) AS DOUBLE), TRY_CAST(trim(rcon2122) AS DOUBLE)) AS ln_tot,
         coalesce(TRY_CAST(trim(rcfd0081) AS DOUBLE), TRY_CAST(trim(rcon0081) AS DOUBLE))
           + coalesce(TRY_CAST(trim(rcfd0071) AS DOUBLE), TRY_CAST(trim(rcon0071) AS DOUBLE)) AS cash,
         coalesce(coalesce(TRY_CAST(trim(rcfd1754) AS DOUBLE), TRY_CAST(trim(rcon1754) AS DOUBLE)), 0)
           + coalesce(coalesce(TRY_CAST(trim(rcfd1773) AS DOUBLE), TRY_CAST(trim(rcon1773) AS DOUBLE)), 0) AS securities,
         TRY_CAST(trim(rcon2200) AS DOUBLE) + coalesce(TRY_CAST(trim(rcfn2200) AS DOUBLE), 0) AS deposits,
         coalesce(TRY_CAST(trim(rcfd3368) AS DOUBLE), TRY_CAST(trim(rcon3368) AS DOUBLE)) AS qtr_avg_assets,
         TRY_CAST(trim(riad4107) AS DOUBLE) AS ytdint_inc,
         TRY_CAST(trim(riad4073) AS DOUBLE) AS ytdint_exp,
         TRY_CAST(trim(riad4074) AS DOUBLE) AS ytdint_inc_net,
         TRY_CAST(trim(riad4340) AS DOUBLE) AS ytdnetinc,
         TRY_CAST(trim(riad4230) AS DOUBLE) AS ytdllprov,
         TRY_CAST(TRY_CAST(trim(riad4150) AS DOUBLE) AS INTEGER) AS num_employees,
         trim(fi_name) AS nm_lgl, trim(filing_type) AS filing_type
  FROM latest
)
SELECT id_rssd, date, assets, equity, ln_tot, cash, securities, deposits, qtr_avg_assets,
       ytdint_inc, ytdint_exp, ytdint_inc_net, ytdnetinc, ytdllprov,
       ytdint_inc - coalesce(lag(ytdint_inc) OVER w, 0) AS q_int_inc,
       ytdint_exp - coalesce(lag(ytdint_exp) OVER w, 0) AS q_int_exp,
       ytdint_inc_net - coalesce(lag(ytdint_inc_net) OVER w, 0) AS q_int_inc_net,
       ytdnetinc - coalesce(lag(ytdnetinc) OVER w, 0) AS q_netinc,
       ytdllprov - coalesce(lag(ytdllprov) OVER w, 0) AS q_llprov,
       num_employees, nm_lgl, filing_type
FROM v WINDOW w AS (PARTITION BY idrssd, y_ ORDER BY date)
