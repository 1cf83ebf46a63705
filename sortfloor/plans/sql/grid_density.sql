-- Percent of failing cells in four border bands and nine inner blocks of each failure map.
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
), k AS (
  SELECT *, n_rows // 5 AS rr, n_cols // 5 AS cc FROM g WHERE sbin <> 0
)
SELECT lot, wafer, sbin,
       CASE WHEN n_rows >= 5 AND n_cols >= 5 THEN [
         100.0 * len(list_filter(idx, lambda i: i // n_cols < rr)) / (rr * n_cols),
         100.0 * len(list_filter(idx, lambda i: i % n_cols >= 4 * cc)) / (n_rows * (n_cols - 4 * cc)),
         100.0 * len(list_filter(idx, lambda i: i // n_cols >= 4 * rr)) / ((n_rows - 4 * rr) * n_cols),
         100.0 * len(list_filter(idx, lambda i: i % n_cols < cc)) / (n_rows * cc),
         100.0 * len(list_filter(idx, lambda i: i // n_cols >= rr AND i // n_cols < 2 * rr AND i % n_cols >= cc AND i % n_cols < 2 * cc)) / (rr * cc),
         100.0 * len(list_filter(idx, lambda i: i // n_cols >= rr AND i // n_cols < 2 * rr AND i % n_cols >= 2 * cc AND i % n_cols < 3 * cc)) / (rr * cc),
         100.0 * len(list_filter(idx, lambda i: i // n_cols >= rr AND i // n_cols < 2 * rr AND i % n_cols >= 3 * cc AND i % n_cols < 4 * cc)) / (rr * cc),
         100.0 * len(list_filter(idx, lambda i: i // n_cols >= 2 * rr AND i // n_cols < 3 * rr AND i % n_cols >= cc AND i % n_cols < 2 * cc)) / (rr * cc),
         100.0 * len(list_filter(idx, lambda i: i // n_cols >= 2 * rr AND i // n_cols < 3 * rr AND i % n_cols >= 2 * cc AND i % n_cols < 3 * cc)) / (rr * cc),
         100.0 * len(list_filter(idx, lambda i: i // n_cols >= 2 * rr AND i // n_cols < 3 * rr AND i % n_cols >= 3 * cc AND i % n_cols < 4 * cc)) / (rr * cc),
         100.0 * len(list_filter(idx, lambda i: i // n_cols >= 3 * rr AND i // n_cols < 4 * rr AND i % n_cols >= cc AND i % n_cols < 2 * cc)) / (rr * cc),
         100.0 * len(list_filter(idx, lambda i: i // n_cols >= 3 * rr AND i // n_cols < 4 * rr AND i % n_cols >= 2 * cc AND i % n_cols < 3 * cc)) / (rr * cc),
         100.0 * len(list_filter(idx, lambda i: i // n_cols >= 3 * rr AND i // n_cols < 4 * rr AND i % n_cols >= 3 * cc AND i % n_cols < 4 * cc)) / (rr * cc)
       ] END AS density
FROM k
