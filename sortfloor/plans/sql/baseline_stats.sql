-- Mean of unit means and their sample spread per scope, product, insertion and sbin.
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
), y AS (
  SELECT *, sum(qty) OVER (PARTITION BY scope, product_type, lot, wafer, site, insertion, sbin)
              / sum(qty) OVER (PARTITION BY scope, product_type, lot, wafer, site, insertion) AS yield,
         CASE scope WHEN 'lot' THEN lot WHEN 'wafer' THEN wafer ELSE CAST(site AS VARCHAR) END AS unit
  FROM c
), u AS (
  SELECT scope, product_type, insertion, sbin, unit, avg(yield) AS m FROM y GROUP BY ALL
)
SELECT scope, product_type, insertion, sbin, count(*) AS units, avg(m) AS mean, coalesce(stddev_samp(m), 0) AS std
FROM u GROUP BY scope, product_type, insertion, sbin
