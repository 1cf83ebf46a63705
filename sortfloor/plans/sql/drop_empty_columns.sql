-- Non-null count of every die_export column and whether a load keeps it.
WITH c AS (
  UNPIVOT (SELECT count(COLUMNS(*)) FROM die_export) ON COLUMNS(*) INTO NAME column_name VALUE non_null
)
SELECT c.column_name, CAST(d.column_index AS INTEGER) AS position, CAST(non_null AS BIGINT) AS non_null,
       non_null > 0 AS kept
FROM c JOIN duckdb_columns() d ON d.table_name = 'die_export' AND d.column_name = c.column_name
