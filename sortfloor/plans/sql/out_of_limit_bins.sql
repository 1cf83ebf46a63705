-- Out-of-limit wafer bins of the dies the load history does not cover yet.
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
      AND h.test_program = e.testprgname AND e.b >= h.begin_timestamp AND e.en <= h.end_timestamp)
), c AS (
  SELECT product_type, lot, wafer, measstep AS insertion, sbin, hbin, count(*) AS qty FROM n GROUP BY ALL
), y AS (
  SELECT *, sum(qty) OVER (PARTITION BY product_type, lot, wafer, insertion, sbin)
              / sum(qty) OVER (PARTITION BY product_type, lot, wafer, insertion) AS yield FROM c
), l AS (
  SELECT DISTINCT product_type, insertion, sbin, coalesce(custom_ub, min_ub) AS lim FROM lot_stats WHERE scope = 'wafer'
), o AS (
  SELECT y.product_type, lot, wafer, y.insertion, y.sbin, round_even(yield, 5) AS yield, coalesce(lim, 0.01) AS "limit",
         round_even(coalesce(lim, 0.01) - yield, 5) AS "offset"
  FROM y LEFT JOIN l ON y.product_type = l.product_type AND y.insertion = l.insertion AND y.sbin = l.sbin
)
SELECT DISTINCT product_type, lot, wafer, insertion, sbin, yield, "limit", "offset" FROM o WHERE "offset" < 0
