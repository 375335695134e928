-- ZIP-year tax panel: income classes summed, suppressed values NULL, dollar years in thousands.
WITH t AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(trim(zipcode), '\.0$', ''), '[0-9]{4,5}')
              THEN lpad(regexp_replace(trim(zipcode), '\.0$', ''), 5, '0') END AS zip,
         year, n1, a00100, n00200, a00200, n00600, a00600, n00900, a00900, n01000, a01000
  FROM tax_zip WHERE agi_stub IS NULL OR agi_stub BETWEEN 1 AND 8
), p AS (
  SELECT zip, year,
         CASE WHEN n1 IS NULL OR trim(n1) IN ('', '--', 'N/A') OR starts_with(trim(n1), '**') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(CASE WHEN starts_with(trim(n1), '*') THEN substr(trim(n1), 2) ELSE trim(n1) END), '[+-]?[0-9]+') THEN trim(CASE WHEN starts_with(trim(n1), '*') THEN substr(trim(n1), 2) ELSE trim(n1) END) END AS BIGINT) END AS n1, CASE WHEN a00100 IS NULL OR trim(a00100) IN ('', '--', 'N/A') OR starts_with(trim(a00100), '**') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(CASE WHEN starts_with(trim(a00100), '*') THEN substr(trim(a00100), 2) ELSE trim(a00100) END), '[+-]?[0-9]+') THEN trim(CASE WHEN starts_with(trim(a00100), '*') THEN substr(trim(a00100), 2) ELSE trim(a00100) END) END AS BIGINT) END AS a00100, CASE WHEN n00200 IS NULL OR trim(n00200) IN ('', '--', 'N/A') OR starts_with(trim(n00200), '**') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(CASE WHEN starts_with(trim(n00200), '*') THEN substr(trim(n00200), 2) ELSE trim(n00200) END), '[+-]?[0-9]+') THEN trim(CASE WHEN starts_with(trim(n00200), '*') THEN substr(trim(n00200), 2) ELSE trim(n00200) END) END AS BIGINT) END AS n00200, CASE WHEN a00200 IS NULL OR trim(a00200) IN ('', '--', 'N/A') OR starts_with(trim(a00200), '**') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(CASE WHEN starts_with(trim(a00200), '*') THEN substr(trim(a00200), 2) ELSE trim(a00200) END), '[+-]?[0-9]+') THEN trim(CASE WHEN starts_with(trim(a00200), '*') THEN substr(trim(a00200), 2) ELSE trim(a00200) END) END AS BIGINT) END AS a00200, CASE WHEN n00600 IS NULL OR trim(n00600) IN ('', '--', 'N/A') OR starts_with(trim(n00600), '**') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(CASE WHEN starts_with(trim(n00600), '*') THEN substr(trim(n00600), 2) ELSE trim(n00600) END), '[+-]?[0-9]+') THEN trim(CASE WHEN starts_with(trim(n00600), '*') THEN substr(trim(n00600), 2) ELSE trim(n00600) END) END AS BIGINT) END AS n00600, CASE WHEN a00600 IS NULL OR trim(a00600) IN ('', '--', 'N/A') OR starts_with(trim(a00600), '**') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(CASE WHEN starts_with(trim(a00600), '*') THEN substr(trim(a00600), 2) ELSE trim(a00600) END), '[+-]?[0-9]+') THEN trim(CASE WHEN starts_with(trim(a00600), '*') THEN substr(trim(a00600), 2) ELSE trim(a00600) END) END AS BIGINT) END AS a00600, CASE WHEN n00900 IS NULL OR trim(n00900) IN ('', '--', 'N/A') OR starts_with(trim(n00900), '**') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(CASE WHEN starts_with(trim(n00900), '*') THEN substr(trim(n00900), 2) ELSE trim(n00900) END), '[+-]?[0-9]+') THEN trim(CASE WHEN starts_with(trim(n00900), '*') THEN substr(trim(n00900), 2) ELSE trim(n00900) END) END AS BIGINT) END AS n00900, CASE WHEN a00900 IS NULL OR trim(a00900) IN ('', '--', 'N/A') OR starts_with(trim(a00900), '**') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(CASE WHEN starts_with(trim(a00900), '*') THEN substr(trim(a00900), 2) ELSE trim(a00900) END), '[+-]?[0-9]+') THEN trim(CASE WHEN starts_with(trim(a00900), '*') THEN substr(trim(a00900), 2) ELSE trim(a00900) END) END AS BIGINT) END AS a00900, CASE WHEN n01000 IS NULL OR trim(n01000) IN ('', '--', 'N/A') OR starts_with(trim(n01000), '**') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(CASE WHEN starts_with(trim(n01000), '*') THEN substr(trim(n01000), 2) ELSE trim(n01000) END), '[+-]?[0-9]+') THEN trim(CASE WHEN starts_with(trim(n01000), '*') THEN substr(trim(n01000), 2) ELSE trim(n01000) END) END AS BIGINT) END AS n01000, CASE WHEN a01000 IS NULL OR trim(a01000) IN ('', '--', 'N/A') OR starts_with(trim(a01000), '**') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(CASE WHEN starts_with(trim(a01000), '*') THEN substr(trim(a01000), 2) ELSE trim(a01000) END), '[+-]?[0-9]+') THEN trim(CASE WHEN starts_with(trim(a01000), '*') THEN substr(trim(a01000), 2) ELSE trim(a01000) END) END AS BIGINT) END AS a01000, 
         1 AS one_
  FROM t WHERE zip IS NOT NULL AND zip NOT IN ('00000', '99999')
), s AS (
  SELECT zip, year, sum(n1) AS n1, sum(n00200) AS n00200,
         CAST(sum(a00100) AS DOUBLE) / CASE WHEN year IN (2007, 2008) THEN 1000 ELSE 1 END AS a00100,
         CAST(sum(a00200) AS DOUBLE) / CASE WHEN year IN (2007, 2008) THEN 1000 ELSE 1 END AS a00200,
         CAST(sum(a00600) AS DOUBLE) / CASE WHEN year IN (2007, 2008) THEN 1000 ELSE 1 END AS a00600,
         CAST(sum(a00900) AS DOUBLE) / CASE WHEN year IN (2007, 2008) THEN 1000 ELSE 1 END AS a00900,
         CAST(sum(a01000) AS DOUBLE) / CASE WHEN year IN (2007, 2008) THEN 1000 ELSE 1 END AS a01000
  FROM p GROUP BY zip, year
)
SELECT zip, year, CAST(n1 AS BIGINT) AS n1, a00100, CAST(n00200 AS BIGINT) AS n00200, a00200, a00600, a00900, a01000,
       CASE WHEN n1 > 0 AND a00100 <> 0 THEN a00200 / a00100 END AS wage_share,
       CASE WHEN n1 > 0 AND a00100 <> 0 THEN a00600 / a00100 END AS div_share
FROM s
