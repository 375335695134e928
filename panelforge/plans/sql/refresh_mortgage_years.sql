-- Per activity year: rows, latest filing and status against a previous build at 2020-01-01.
SELECT TRY_CAST(trim(activity_year) AS INTEGER) AS year, count(*) AS rows, max(filed_at) AS latest_filed,
       CASE WHEN min(filed_at) > TIMESTAMP '2020-01-01 00:00:00' THEN 'new'
            WHEN max(filed_at) > TIMESTAMP '2020-01-01 00:00:00' THEN 'changed'
            ELSE 'loaded' END AS status
FROM loan_applications GROUP BY 1
