-- History rows a load of the export appends: new dies summarised under the next task id.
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
      AND h.test_program = e.testprgname AND e.b >= h.begin_timestamp AND e.en <= h.end_timestamp))
SELECT (SELECT CAST(coalesce(max(task_id), 0) + 1 AS BIGINT) FROM lot_info) AS task_id, product_type, lot,
       'wafer' AS package, test_mode, testprgname AS test_program, min(b) AS begin_timestamp, max(en) AS end_timestamp
FROM n GROUP BY product_type, lot, test_mode, testprgname
