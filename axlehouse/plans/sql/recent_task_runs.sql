FROM task_runs ORDER BY scheduled_time DESC, task_name, batch_id DESC LIMIT 20
