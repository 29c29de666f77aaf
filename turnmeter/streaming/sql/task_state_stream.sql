SELECT session_id, task_id, how, valid_from AS set_at FROM {{task_timeline}} WHERE valid_to IS NULL
