-- Rows, year span and distinct institutions, branches and certificates of the branch table.
SELECT count(*) AS rows, min(year) AS first_year, max(year) AS last_year, count(DISTINCT rssdid) AS institutions,
       count(DISTINCT uninumbr) AS branches, count(DISTINCT cert) AS certs
FROM branch_deposits
