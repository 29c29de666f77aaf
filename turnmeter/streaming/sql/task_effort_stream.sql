SELECT * FROM {{task_totals}}
