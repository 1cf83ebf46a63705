-- Out-of-limit tester sites of each wafer bin, listed in site order with their die counts.
WITH d AS (
  SELECT substring(producttype, 1, 11) AS product_type, lot, wafer, site_no AS site, measstep AS insertion, sbin, hbin
  FROM die_export
), c AS (
  SELECT product_type, lot, wafer, site, insertion, sbin, hbin, count(*) AS qty FROM d GROUP BY ALL
), y AS (
  SELECT *, sum(qty) OVER (PARTITION BY product_type, lot, wafer, site, insertion, sbin)
              / sum(qty) OVER (PARTITION BY product_type, lot, wafer, site, insertion) AS yield FROM c
), sl AS (
  SELECT DISTINCT product_type, insertion, sbin, coalesce(custom_ub, min_ub) AS lim FROM lot_stats WHERE scope = 'site'
), ps AS (
  SELECT y.product_type, lot, wafer, y.insertion, y.sbin, site, sum(qty) AS qty,
         bool_or(coalesce(lim, 0.15) - yield < 0) AS fails
  FROM y LEFT JOIN sl ON y.product_type = sl.product_type AND y.insertion = sl.insertion AND y.sbin = sl.sbin
  GROUP BY ALL
), fsl AS (
  SELECT product_type, lot, wafer, insertion, sbin, CAST(count(*) AS INTEGER) AS sites,
         string_agg('site' || site || ' ' || qty || 'qty', ', ' ORDER BY site) AS site_list
  FROM ps WHERE fails AND site IS NOT NULL GROUP BY ALL
)
SELECT * FROM fsl
