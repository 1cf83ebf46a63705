-- Good dies per wafer and insertion after retest.
WITH r AS (
  SELECT substring(producttype, 1, 11) AS product_type, lot, wafer, measstep AS insertion, x, y, submeasstep, sbin
  FROM die_export WHERE wafer IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND sbin IS NOT NULL
), die AS (
  SELECT product_type, lot, wafer, insertion, x, y,
         bool_or(submeasstep = 'A') AS a, bool_or(submeasstep = 'A' AND sbin = 0) AS ag,
         bool_or(submeasstep = 'B' AND sbin = 0) AS bg
  FROM r GROUP BY ALL
), w AS (
  SELECT product_type, lot, wafer, insertion, count(*) AS dies, count(*) FILTER (WHERE ag) AS first_pass_good,
         count(*) FILTER (WHERE NOT ag AND bg) AS recovered
  FROM die WHERE a GROUP BY ALL
)
SELECT *, first_pass_good + recovered AS projected_good, (first_pass_good + recovered) / dies AS projected_yield FROM w
