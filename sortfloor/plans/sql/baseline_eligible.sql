-- Wafer yield rows allowed into a baseline: only pass bins strictly between 0.2 and 0.6 are dropped.
WITH d AS (
  SELECT substring(producttype, 1, 11) AS product_type, lot, wafer, measstep AS insertion, sbin, hbin FROM die_export
), c AS (
  SELECT product_type, lot, wafer, insertion, sbin, hbin, count(*) AS qty FROM d GROUP BY ALL
), y AS (
  SELECT *, sum(qty) OVER (PARTITION BY product_type, lot, wafer, insertion, sbin)
              / sum(qty) OVER (PARTITION BY product_type, lot, wafer, insertion) AS yield FROM c
)
SELECT * FROM y WHERE coalesce((sbin = 0 AND yield >= 0.6) OR sbin <> 0 OR yield <= 0.2, false)
