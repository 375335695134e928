-- Institutions with new branch pairs in 2011 and no rows in 2004-2010.
WITH pairs AS (
  SELECT uninumbr, rssdid, min(year) AS first FROM branch_deposits WHERE rssdid IS NOT NULL GROUP BY 1, 2
), tr AS (
  SELECT rssdid, count(*) AS new_pairs FROM pairs WHERE first = 2011
    AND rssdid NOT IN (SELECT rssdid FROM branch_deposits WHERE rssdid IS NOT NULL AND year BETWEEN 2004 AND 2010)
  GROUP BY rssdid
)
SELECT rssdid, new_pairs FROM tr
