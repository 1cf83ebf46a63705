-- lot_data rows of a load: yields and offsets of its new dies per lot, wafer and site.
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
              / sum(qty) OVER (PARTITION BY scope, product_type, lot, wafer, site, insertion) AS yield FROM c
), l AS (
  SELECT DISTINCT product_type, scope, insertion, sbin, coalesce(custom_ub, min_ub) AS lim FROM lot_stats
)
SELECT (SELECT CAST(coalesce(max(task_id), 0) + 1 AS BIGINT) FROM lot_info) AS task_id, y.scope, y.product_type, lot,
       wafer, site, y.insertion, y.sbin, hbin, qty, round_even(yield, 5) AS yield,
       round_even(coalesce(lim, CASE y.scope WHEN 'site' THEN 0.15 ELSE 0.01 END) - yield, 5) AS "offset"
FROM y LEFT JOIN l ON y.product_type = l.product_type AND y.scope = l.scope AND y.insertion = l.insertion
                  AND y.sbin = l.sbin
