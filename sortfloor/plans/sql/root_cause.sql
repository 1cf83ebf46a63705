-- Root cause of each review-candidate wafer bin.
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
),
wd AS (
  SELECT substring(producttype, 1, 11) AS product_type, lot, wafer, measstep AS insertion, sbin, hbin FROM die_export
), wc AS (
  SELECT product_type, lot, wafer, insertion, sbin, hbin, count(*) AS qty FROM wd GROUP BY ALL
), wy AS (
  SELECT *, sum(qty) OVER (PARTITION BY product_type, lot, wafer, insertion, sbin)
              / sum(qty) OVER (PARTITION BY product_type, lot, wafer, insertion) AS yield FROM wc
), wl AS (
  SELECT DISTINCT product_type, insertion, sbin, coalesce(custom_ub, min_ub) AS lim FROM lot_stats WHERE scope = 'wafer'
), o AS (
  SELECT wy.product_type, lot, wafer, wy.insertion, wy.sbin, round_even(yield, 5) AS yield,
         round_even(coalesce(lim, 0.01) - yield, 5) AS "offset"
  FROM wy LEFT JOIN wl ON wy.product_type = wl.product_type AND wy.insertion = wl.insertion AND wy.sbin = wl.sbin
), rc AS (
  SELECT DISTINCT product_type, lot, wafer, insertion, sbin, yield, "offset",
         CASE WHEN "offset" < 0 THEN 'fail' ELSE 'pass' END AS pf
  FROM o WHERE sbin = 0 OR "offset" < 0
)
SELECT rc.product_type, rc.lot, rc.wafer, rc.insertion, rc.sbin, rc.pf,
       CASE WHEN rc.sbin = 0 THEN 'NA'
            WHEN NOT EXISTS (SELECT 1 FROM lot_stats s WHERE s.scope = 'site' AND s.product_type = rc.product_type
                             AND s.insertion = rc.insertion AND s.sbin = rc.sbin) THEN 'new'
            WHEN fsl.site_list IS NULL THEN 'unknown'
            ELSE fsl.site_list END AS root_cause
FROM rc LEFT JOIN fsl ON rc.product_type = fsl.product_type AND rc.lot = fsl.lot AND rc.wafer IS NOT DISTINCT FROM fsl.wafer
                    AND rc.insertion = fsl.insertion AND rc.sbin = fsl.sbin
