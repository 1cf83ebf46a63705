-- Retest feature vectors standardised per position with the population mean and std of all usable rows.
WITH r AS (
  SELECT DISTINCT ON (row_id) row_id, features FROM retest_samples
  WHERE len(features) = 28 AND NOT list_bool_or(list_transform(features, lambda x: isnan(x)))
), e AS (
  SELECT row_id, unnest(features) AS v, generate_subscripts(features, 1) AS i FROM r
), s AS (
  SELECT i, avg(v) AS m, CASE WHEN stddev_pop(v) > 0 THEN stddev_pop(v) ELSE 1 END AS sd FROM e GROUP BY i
)
SELECT row_id, list((v - m) / sd ORDER BY e.i) AS scaled FROM e JOIN s USING (i) GROUP BY row_id
