-- Row count and largest first-column value of each stored table.
SELECT 'die_export' AS table_name, count(*) AS row_count, 'lot' AS first_column, max(lot) AS max_first FROM die_export
UNION ALL SELECT 'lot_info', count(*), 'task_id', CAST(max(task_id) AS VARCHAR) FROM lot_info
UNION ALL SELECT 'lot_stats', count(*), 'family', max(family) FROM lot_stats
UNION ALL SELECT 'model_registry', count(*), 'typ', max(typ) FROM model_registry
UNION ALL SELECT 'wafer_maps', count(*), 'map_id', CAST(max(map_id) AS VARCHAR) FROM wafer_maps
UNION ALL SELECT 'retest_samples', count(*), 'row_id', CAST(max(row_id) AS VARCHAR) FROM retest_samples
UNION ALL SELECT 'stdf_files', count(*), 'path', max(path) FROM stdf_files
