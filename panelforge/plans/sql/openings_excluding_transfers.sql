-- Yearly openings without the openings of 2011 transfer acquirers (NULL institutions kept).
WITH f AS (
  SELECT uninumbr, year, cert, rssdid, namefull FROM (
    SELECT *, row_number() OVER (PARTITION BY uninumbr ORDER BY year, cert NULLS FIRST, rssdid NULLS FIRST, namefull NULLS FIRST) AS rn
    FROM branch_deposits WHERE uninumbr IS NOT NULL
  ) WHERE rn = 1
), pairs AS (
  SELECT uninumbr, rssdid, min(year) AS first FROM branch_deposits WHERE rssdid IS NOT NULL GROUP BY 1, 2
), tr AS (
  SELECT rssdid, count(*) AS new_pairs FROM pairs WHERE first = 2011
    AND rssdid NOT IN (SELECT rssdid FROM branch_deposits WHERE rssdid IS NOT NULL AND year BETWEEN 2004 AND 2010)
  GROUP BY rssdid
)
SELECT year, count(*) AS openings FROM f WHERE rssdid IS NULL OR rssdid NOT IN (SELECT rssdid FROM tr) GROUP BY year
