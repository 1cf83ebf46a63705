-- Failed, retested and recovered dies per wafer and first-pass failing bin.
WITH r AS (
  SELECT substring(producttype, 1, 11) AS product_type, lot, wafer, measstep AS insertion, x, y, submeasstep, sbin
  FROM die_export WHERE wafer IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND sbin IS NOT NULL
), f AS (
  SELECT DISTINCT product_type, lot, wafer, insertion, x, y, sbin FROM r WHERE submeasstep = 'A' AND sbin <> 0
), b AS (
  SELECT product_type, lot, wafer, insertion, x, y, bool_or(sbin = 0) AS good FROM r WHERE submeasstep = 'B' GROUP BY ALL
)
SELECT f.product_type, f.lot, f.wafer, f.insertion, f.sbin, count(*) AS failed, count(b.good) AS retested,
       count(*) FILTER (WHERE b.good) AS recovered
FROM f LEFT JOIN b USING (product_type, lot, wafer, insertion, x, y)
GROUP BY f.product_type, f.lot, f.wafer, f.insertion, f.sbin
