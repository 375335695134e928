-- Typed branch-year panel from distinct raw rows.
SELECT uninumbr, year, cert, rssdid, rssdhcr,
       TRY_CAST(trim(replace(asset, ',', '')) AS BIGINT) AS asset,
       TRY_CAST(trim(replace(depsumbr, ',', '')) AS BIGINT) AS depsumbr,
       brnum,
       lpad(NULLIF(trim(stcntybr), ''), 5, '0') AS county_fips,
       lpad(NULLIF(trim(zipbr), ''), 5, '0') AS zip5,
       NULLIF(trim(stalp), '') AS stalp, NULLIF(trim(namefull), '') AS namefull,
       CAST(try_strptime(trim(estymd), '%m/%d/%Y') AS DATE) AS est_date
FROM (SELECT DISTINCT * FROM branch_deposits)
