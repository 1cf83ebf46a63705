-- Recomputed default, floored and effective upper limits of every stored limit row.
WITH s AS (
  SELECT *, CASE scope WHEN 'site' THEN 7 WHEN 'lot' THEN 6 WHEN 'wafer' THEN 6 END AS k,
            CASE scope WHEN 'site' THEN 0.15 WHEN 'lot' THEN 0.01 WHEN 'wafer' THEN 0.01 END AS fl
  FROM lot_stats
), u AS (
  SELECT *, mean + (mean * 0.01 + std * k) AS d FROM s
)
SELECT product_type, scope, insertion, sbin, round_even(d, 5) AS default_ub, round_even(greatest(d, fl), 5) AS min_ub,
       round_even(coalesce(custom_ub, greatest(d, fl)), 5) AS "limit",
       round_even(greatest(d, fl), 5) = round_even(min_ub, 5) AS stored_matches
FROM u
