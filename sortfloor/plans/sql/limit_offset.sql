-- Wafer bin yields with their upper limit and offset = limit - yield.
WITH d AS (
  SELECT substring(producttype, 1, 11) AS product_type, lot, wafer, measstep AS insertion, sbin, hbin FROM die_export
), c AS (
  SELECT product_type, lot, wafer, insertion, sbin, hbin, count(*) AS qty FROM d GROUP BY ALL
), y AS (
  SELECT *, sum(qty) OVER (PARTITION BY product_type, lot, wafer, insertion, sbin)
              / sum(qty) OVER (PARTITION BY product_type, lot, wafer, insertion) AS yield FROM c
), l AS (
  SELECT DISTINCT product_type, insertion, sbin, coalesce(custom_ub, min_ub) AS lim FROM lot_stats WHERE scope = 'wafer'
)
SELECT y.product_type, lot, wafer, y.insertion, y.sbin, hbin, qty, round_even(yield, 5) AS yield,
       coalesce(lim, 0.01) AS "limit", round_even(coalesce(lim, 0.01) - yield, 5) AS "offset"
FROM y LEFT JOIN l ON y.product_type = l.product_type AND y.insertion = l.insertion AND y.sbin = l.sbin
