-- Binary failure maps of each lot, wafer and failing sbin.
WITH e AS (
  SELECT lot, wafer, min(x) AS min_x, min(y) AS min_y, max(y) - min(y) + 1 AS n_rows, max(x) - min(x) + 1 AS n_cols
  FROM die_export WHERE wafer IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL GROUP BY lot, wafer
), c AS (
  SELECT DISTINCT d.lot, d.wafer, d.sbin, e.n_rows, e.n_cols, (d.y - e.min_y) * e.n_cols + (d.x - e.min_x) AS idx
  FROM die_export d JOIN e ON d.lot = e.lot AND d.wafer = e.wafer
  WHERE d.x IS NOT NULL AND d.y IS NOT NULL AND d.sbin IS NOT NULL
), g AS (
  SELECT lot, wafer, sbin, CAST(n_rows AS INTEGER) AS n_rows, CAST(n_cols AS INTEGER) AS n_cols, list(idx) AS idx
  FROM c GROUP BY ALL
)
SELECT lot, wafer, sbin, n_rows, n_cols,
       list_transform(range(n_rows * n_cols), lambda i: CAST(CASE WHEN list_contains(idx, i) THEN 1 ELSE 0 END AS TINYINT)) AS cells
FROM g WHERE sbin <> 0
