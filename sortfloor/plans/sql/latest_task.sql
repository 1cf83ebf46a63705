-- History rows of the newest task.
SELECT * FROM lot_info WHERE task_id = (SELECT max(task_id) FROM lot_info)
