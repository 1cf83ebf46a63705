-- Lot yields labelled with the products the load history records for the same lot and insertion.
WITH d AS (
  SELECT substring(producttype, 1, 11) AS product_type, lot, measstep AS insertion, sbin, hbin FROM die_export
), c AS (
  SELECT product_type, lot, insertion, sbin, hbin, count(*) AS qty FROM d GROUP BY ALL
), y AS (
  SELECT *, sum(qty) OVER (PARTITION BY product_type, lot, insertion, sbin)
              / sum(qty) OVER (PARTITION BY product_type, lot, insertion) AS yield FROM c
), i AS (
  SELECT DISTINCT lot, substring(test_mode, 1, 2) AS insertion, product_type AS info_product FROM lot_info
)
SELECT y.lot, y.insertion, sbin, hbin, qty, yield, info_product
FROM y LEFT JOIN i ON y.lot = i.lot AND y.insertion = i.insertion
