-- Loan rows per year (no published counts given) and consolidated holding filers per quarter against 100-5000.
SELECT 'loans' AS panel, CAST(TRY_CAST(trim(activity_year) AS INTEGER) AS VARCHAR) AS period, count(*) AS rows, 'ok' AS status
FROM loan_applications GROUP BY 2
UNION ALL
SELECT 'holding', trim(rssd9999), count(DISTINCT CASE WHEN TRY_CAST(trim(bhck2170) AS DOUBLE) IS NOT NULL THEN rssd9001 END),
       CASE WHEN count(DISTINCT CASE WHEN TRY_CAST(trim(bhck2170) AS DOUBLE) IS NOT NULL THEN rssd9001 END) BETWEEN 100 AND 5000
            THEN 'ok' ELSE 'warn' END
FROM holding_filings GROUP BY 2
