-- The id of the next load task.
SELECT CAST(coalesce(max(task_id), 0) + 1 AS BIGINT) AS task_id FROM lot_info
