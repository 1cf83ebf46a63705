-- Lot, wafer and site bin yields stacked with an explicit scope, rounded half to even.
WITH d AS (
  SELECT substring(producttype, 1, 11) AS product_type, lot, wafer, site_no AS site, measstep AS insertion, sbin, hbin
  FROM die_export
), c AS (
  SELECT 'lot' AS scope, product_type, lot, NULL::VARCHAR AS wafer, NULL::INTEGER AS site, insertion, sbin, hbin, count(*) AS qty
  FROM d GROUP BY product_type, lot, insertion, sbin, hbin
  UNION ALL
  SELECT 'wafer', product_type, lot, wafer, NULL::INTEGER, insertion, sbin, hbin, count(*)
  FROM d GROUP BY product_type, lot, wafer, insertion, sbin, hbin
  UNION ALL
  SELECT 'site', product_type, lot, wafer, site, insertion, sbin, hbin, count(*)
  FROM d GROUP BY product_type, lot, wafer, site, insertion, sbin, hbin
)
SELECT scope, product_type, lot, wafer, site, insertion, sbin, hbin, qty,
       round_even(sum(qty) OVER (PARTITION BY scope, product_type, lot, wafer, site, insertion, sbin)
         / sum(qty) OVER (PARTITION BY scope, product_type, lot, wafer, site, insertion), 5) AS yield
FROM c
