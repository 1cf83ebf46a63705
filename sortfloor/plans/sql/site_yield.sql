-- Bin quantity and yield per product, lot, wafer, tester site, insertion, sbin and hbin.
WITH d AS (
  SELECT substring(producttype, 1, 11) AS product_type, lot, wafer, site_no AS site, measstep AS insertion, sbin, hbin
  FROM die_export
), c AS (
  SELECT product_type, lot, wafer, site, insertion, sbin, hbin, count(*) AS qty FROM d GROUP BY ALL
)
SELECT product_type, lot, wafer, site, insertion, sbin, hbin, qty,
       sum(qty) OVER (PARTITION BY product_type, lot, wafer, site, insertion, sbin)
         / sum(qty) OVER (PARTITION BY product_type, lot, wafer, site, insertion) AS yield
FROM c
