-- Each quote copied to every account that uses its setter's rates.
SELECT s.acct_nbr AS branch_acct, q.accountnumber AS setter_acct, q.datesurveyed, q.prd_typ_join,
       TRY_CAST(trim(q.apy) AS DOUBLE) AS apy, s.state, s.rssd_id
FROM rate_quotes q JOIN rate_setters s ON s.acct_nbr_rt = q.accountnumber
