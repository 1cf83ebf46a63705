-- Failing share in eight 45-degree sectors (from -pi, by atan2) per labelled square map.
WITH m AS (
  SELECT DISTINCT ON (map_id) map_id, n_rows AS n, cells FROM wafer_maps
  WHERE n_rows = n_cols AND len(cells) = n_rows * n_cols
), p AS (
  SELECT map_id, n, n / 2.0 AS c, unnest(range(n * n)) AS i, cells FROM m
), q AS (
  SELECT map_id, c, i // n - c AS dy, i % n - c AS dx, cells[i + 1] = 1 AS f FROM p
), d AS (
  SELECT * FROM q WHERE dx * dx + dy * dy <= (c - 1) * (c - 1)
), s AS (
  SELECT map_id, f,
    CASE WHEN dy < 0 AND dx < 0 AND abs(dy) < abs(dx) THEN 0
         WHEN dy < 0 AND dx < 0 AND abs(dy) >= abs(dx) THEN 1
         WHEN dy < 0 AND dx >= 0 AND abs(dy) > abs(dx) THEN 2
         WHEN dy < 0 AND dx > 0 AND abs(dy) <= abs(dx) THEN 3
         WHEN dy >= 0 AND (dx > dy OR (dx = 0 AND dy = 0)) THEN 4
         WHEN dy > 0 AND dx > 0 AND dy >= dx THEN 5
         WHEN dy > 0 AND dx <= 0 AND dy > abs(dx) THEN 6
         WHEN dy > 0 AND dx < 0 AND dy <= abs(dx) THEN 7 END AS k
  FROM d
)
SELECT m.map_id, [
  coalesce((SELECT count(*) FILTER (WHERE f) / nullif(count(*), 0) FROM s WHERE s.map_id = m.map_id AND k = 0), 0.0),
  coalesce((SELECT count(*) FILTER (WHERE f) / nullif(count(*), 0) FROM s WHERE s.map_id = m.map_id AND k = 1), 0.0),
  coalesce((SELECT count(*) FILTER (WHERE f) / nullif(count(*), 0) FROM s WHERE s.map_id = m.map_id AND k = 2), 0.0),
  coalesce((SELECT count(*) FILTER (WHERE f) / nullif(count(*), 0) FROM s WHERE s.map_id = m.map_id AND k = 3), 0.0),
  coalesce((SELECT count(*) FILTER (WHERE f) / nullif(count(*), 0) FROM s WHERE s.map_id = m.map_id AND k = 4), 0.0),
  coalesce((SELECT count(*) FILTER (WHERE f) / nullif(count(*), 0) FROM s WHERE s.map_id = m.map_id AND k = 5), 0.0),
  coalesce((SELECT count(*) FILTER (WHERE f) / nullif(count(*), 0) FROM s WHERE s.map_id = m.map_id AND k = 6), 0.0),
  coalesce((SELECT count(*) FILTER (WHERE f) / nullif(count(*), 0) FROM s WHERE s.map_id = m.map_id AND k = 7), 0.0)
] AS density FROM m
