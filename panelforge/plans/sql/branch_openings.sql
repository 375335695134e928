-- New branches per year, institution and name, each branch counted in its first year.
WITH f AS (
  SELECT uninumbr, year, cert, rssdid, namefull FROM (
    SELECT *, row_number() OVER (PARTITION BY uninumbr ORDER BY year, cert NULLS FIRST, rssdid NULLS FIRST, namefull NULLS FIRST) AS rn
    FROM branch_deposits WHERE uninumbr IS NOT NULL
  ) WHERE rn = 1
)
SELECT year, cert, namefull, count(*) AS openings FROM f GROUP BY 1, 2, 3
