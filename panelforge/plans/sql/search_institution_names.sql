-- Institutions whose trimmed names contain 'savings' or 'trust', first year seen per source, id and name.
WITH n AS (
  SELECT 'call_schedules' AS source, TRY_CAST(trim(idrssd) AS BIGINT) AS id, trim(fi_name) AS name,
         TRY_CAST(substr(trim(report_date), 1, 4) AS INTEGER) AS year
  FROM call_schedules
  UNION ALL
  SELECT 'branch_deposits', rssdid, trim(namefull), year FROM branch_deposits
)
SELECT source, id, name, min(year) AS first_year FROM n
WHERE id IS NOT NULL AND (contains(lower(name), 'savings') OR contains(lower(name), 'trust'))
GROUP BY 1, 2, 3
