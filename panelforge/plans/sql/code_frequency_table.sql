-- Counts per raw and harmonized loan purpose pair.
SELECT trim(loan_purpose) AS raw,
       CASE WHEN trim(loan_purpose) IN ('31', '32') THEN '3'
            WHEN lower(trim(loan_purpose)) = 'home purchase' THEN '1'
            WHEN lower(trim(loan_purpose)) = 'home improvement' THEN '2'
            WHEN lower(trim(loan_purpose)) = 'refinancing' THEN '3'
            ELSE trim(loan_purpose) END AS harmonized,
       count(*) AS n
FROM loan_applications GROUP BY 1, 2
