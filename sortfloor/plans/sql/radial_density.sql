-- Failing share in five nested discs per labelled square map.
WITH m AS (
  SELECT DISTINCT ON (map_id) map_id, n_rows AS n, cells FROM wafer_maps
  WHERE n_rows = n_cols AND len(cells) = n_rows * n_cols
), p AS (
  SELECT map_id, n, n / 2.0 AS c, unnest(range(n * n)) AS i, cells FROM m
), q AS (
  SELECT map_id, c, i // n - c AS dy, i % n - c AS dx, cells[i + 1] = 1 AS f FROM p
), d AS (
  SELECT * FROM q WHERE dx * dx + dy * dy <= (c - 1) * (c - 1)
), r AS (
  SELECT map_id, f, sqrt(dx * dx + dy * dy) AS dist, c FROM d
)
SELECT m.map_id, [
  coalesce((SELECT count(*) FILTER (WHERE f) / nullif(count(*), 0) FROM r WHERE r.map_id = m.map_id AND dist < c * 0.2), 0.0),
  coalesce((SELECT count(*) FILTER (WHERE f) / nullif(count(*), 0) FROM r WHERE r.map_id = m.map_id AND dist < c * 0.4), 0.0),
  coalesce((SELECT count(*) FILTER (WHERE f) / nullif(count(*), 0) FROM r WHERE r.map_id = m.map_id AND dist < c * 0.6), 0.0),
  coalesce((SELECT count(*) FILTER (WHERE f) / nullif(count(*), 0) FROM r WHERE r.map_id = m.map_id AND dist < c * 0.8), 0.0),
  coalesce((SELECT count(*) FILTER (WHERE f) / nullif(count(*), 0) FROM r WHERE r.map_id = m.map_id AND dist < c * 1.0), 0.0)
] AS density FROM m
