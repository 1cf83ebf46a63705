-- The limit table rebuilt from the new dies' unrounded yields, overrides carried forward.
WITH e AS (
  SELECT *, substring(producttype, 1, 11) AS product_type,
         measstep || submeasstep || CASE meascategory WHEN 'PRODUCTIVE' THEN 'P' WHEN 'ENGINEERING' THEN 'E'
                                      WHEN 'ANALYSIS' THEN 'X' ELSE meascategory END AS test_mode,
         CASE WHEN regexp_full_match(begintimestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(begintimestamp, '%Y-%m-%d %H:%M:%S') END AS b,
         CASE WHEN regexp_full_match(endtimestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(endtimestamp, '%Y-%m-%d %H:%M:%S') END AS en
  FROM die_export
), n AS (
  SELECT * FROM e WHERE NOT EXISTS (
    SELECT 1 FROM lot_info h WHERE h.product_type = e.product_type AND h.lot = e.lot AND h.test_mode = e.test_mode
      AND h.test_program = e.testprgname AND e.b >= h.begin_timestamp AND e.en <= h.end_timestamp)),
d AS (
  SELECT product_type, lot, wafer, site_no AS site, measstep AS insertion, sbin, hbin FROM n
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
), k AS (
  SELECT * FROM y WHERE coalesce((sbin = 0 AND yield >= 0.6) OR sbin <> 0 OR yield <= 0.2, false)
), u AS (
  SELECT scope, product_type, insertion, sbin, unit, avg(yield) AS m FROM k GROUP BY ALL
), s AS (
  SELECT scope, product_type, insertion, sbin, avg(m) AS mean, coalesce(stddev_samp(m), 0) AS std,
         CASE scope WHEN 'site' THEN 7 ELSE 6 END AS k, CASE scope WHEN 'site' THEN 0.15 ELSE 0.01 END AS fl
  FROM u GROUP BY scope, product_type, insertion, sbin
), o AS (
  SELECT product_type, scope, insertion, sbin, max(custom_ub) AS custom_ub FROM lot_stats
  WHERE custom_ub IS NOT NULL GROUP BY ALL
)
SELECT 'A1G' AS family, s.product_type, s.scope, s.insertion, s.sbin, round_even(mean, 5) AS mean,
       round_even(std, 5) AS std, 'mean + (mean * 0.01 + std * ' || k || ')' AS default_ub_formula,
       round_even(mean + (mean * 0.01 + std * k), 5) AS default_ub,
       round_even(greatest(mean + (mean * 0.01 + std * k), fl), 5) AS min_ub, round_even(o.custom_ub, 5) AS custom_ub
FROM s LEFT JOIN o ON s.product_type = o.product_type AND s.scope = o.scope AND s.insertion = o.insertion
                  AND s.sbin = o.sbin
