-- Bounding box and distinct die positions of each lot and wafer.
WITH p AS (SELECT DISTINCT lot, wafer, x, y FROM die_export WHERE wafer IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL)
SELECT lot, wafer, min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y,
       CAST(max(y) - min(y) + 1 AS INTEGER) AS n_rows, CAST(max(x) - min(x) + 1 AS INTEGER) AS n_cols,
       count(*) AS dies
FROM p GROUP BY lot, wafer
