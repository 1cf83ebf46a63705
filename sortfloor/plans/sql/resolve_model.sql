-- Retest model key of each product and test-program revision among failing dies, with the newest model as fallback.
WITH p AS (
  SELECT DISTINCT substring(producttype, 1, 11) AS product_type, testprgrev FROM die_export
  WHERE sbin IS NOT NULL AND sbin <> 0
), k AS (
  SELECT *, product_type || '_' || replace(testprgrev, '.', '') AS key FROM p
), fb AS (
  SELECT split_part(typ, '_', 1) || '_' || split_part(typ, '_', 2) AS fkey FROM model_registry
  WHERE NOT starts_with(typ, 'PR') ORDER BY datetime DESC, typ ASC LIMIT 1
), r AS (
  SELECT k.*, EXISTS (SELECT 1 FROM model_registry m WHERE m.typ = k.key || '_VC_model.sav') AS hit FROM k
), m AS (
  SELECT product_type, testprgrev, CASE WHEN hit THEN key ELSE (SELECT fkey FROM fb) END AS model_key, NOT hit AS fallback
  FROM r
)
SELECT product_type, testprgrev, model_key, split_part(model_key, '_', 1) AS model_product,
       CASE WHEN strpos(model_key, '_') > 0 THEN substring(model_key, strpos(model_key, '_') + 1) END AS model_tp_version,
       fallback
FROM m
