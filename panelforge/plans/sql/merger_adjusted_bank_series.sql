-- Balances per quarter of the banks that are left after every merger, following ever later events from bank to bank.
WITH RECURSIVE e AS (
  SELECT id_rssd_predecessor AS bank, id_rssd_successor AS nxt, strptime(trim(d_dt_trans), '%m/%d/%Y') AS d FROM mergers
  WHERE id_rssd_successor IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_rssd_predecessor ORDER BY d DESC, id_rssd_successor) = 1
), w AS (
  SELECT bank, nxt AS reached, d, 1 AS hops FROM e
  UNION ALL SELECT w.bank, e.nxt, e.d, hops + 1 FROM w JOIN e ON e.bank = w.reached AND e.d > w.d
), s AS (
  SELECT bank, reached AS survivor FROM w QUALIFY row_number() OVER (PARTITION BY bank ORDER BY hops DESC) = 1
), f AS (
  SELECT TRY_CAST(trim(idrssd) AS BIGINT) AS bank, report_date, loaded_at,
         coalesce(TRY_CAST(trim(rcfd2170) AS DOUBLE), TRY_CAST(trim(rcon2170) AS DOUBLE)) AS assets,
         coalesce(TRY_CAST(trim(rcfd3210) AS DOUBLE), TRY_CAST(trim(rcon3210) AS DOUBLE)) AS equity,
         coalesce(TRY_CAST(trim(rcfd2122) AS DOUBLE), TRY_CAST(trim(rcon2122) AS DOUBLE)) AS ln_tot
  FROM call_schedules
  QUALIFY row_number() OVER (PARTITION BY idrssd, report_date ORDER BY loaded_at DESC, assets DESC NULLS LAST,
    equity DESC NULLS LAST, ln_tot DESC NULLS LAST) = 1
)
SELECT coalesce(survivor, bank) AS survivor, CAST(strptime(trim(report_date), '%Y%m%d') AS DATE) AS date, count(*) AS banks,
       sum(assets) AS assets, sum(equity) AS equity, sum(ln_tot) AS ln_tot
FROM f LEFT JOIN s USING (bank) GROUP BY 1, 2
