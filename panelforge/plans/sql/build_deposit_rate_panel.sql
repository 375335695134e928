-- Quotes of retained tiers with unified amount, numeric rates and rate-setter identity.
WITH q AS (SELECT *, year(datesurveyed) AS year, trim(productdescription) AS description FROM rate_quotes),
t AS (SELECT year, prd_typ_join, description, count(DISTINCT accountnumber) AS setters FROM q GROUP BY 1, 2, 3),
y AS (SELECT year, count(DISTINCT accountnumber) AS n FROM q GROUP BY 1),
keep AS (SELECT t.year, prd_typ_join, description FROM t JOIN y ON t.year = y.year WHERE setters / n >= 0.10)
SELECT q.accountnumber, q.datesurveyed, q.year, q.prd_typ_join, q.description AS productdescription,
       TRY_CAST(trim(CASE WHEN q.maxtoearn IS NULL AND q.year <= 2020 THEN q.mintoearn ELSE q.amount END) AS DOUBLE) AS amount,
       TRY_CAST(trim(q.rate) AS DOUBLE) AS rate, TRY_CAST(trim(q.apy) AS DOUBLE) AS apy,
       s.rssd_id, s.state, s.cnty_fps
FROM q JOIN keep k ON q.year = k.year AND q.prd_typ_join IS NOT DISTINCT FROM k.prd_typ_join
  AND q.description IS NOT DISTINCT FROM k.description
LEFT JOIN rate_setters s ON s.acct_nbr = q.accountnumber
