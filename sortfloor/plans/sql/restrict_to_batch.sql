-- Wafer yields whose lot and product both occur in the newest load task.
WITH d AS (
  SELECT substring(producttype, 1, 11) AS product_type, lot, wafer, measstep AS insertion, sbin, hbin FROM die_export
), c AS (
  SELECT product_type, lot, wafer, insertion, sbin, hbin, count(*) AS qty FROM d GROUP BY ALL
), y AS (
  SELECT *, sum(qty) OVER (PARTITION BY product_type, lot, wafer, insertion, sbin)
              / sum(qty) OVER (PARTITION BY product_type, lot, wafer, insertion) AS yield FROM c
), b AS (
  SELECT * FROM lot_info WHERE task_id = (SELECT max(task_id) FROM lot_info)
)
SELECT * FROM y WHERE lot IN (SELECT lot FROM b) AND product_type IN (SELECT product_type FROM b)
