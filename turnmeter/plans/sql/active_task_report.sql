SELECT coalesce(user_name, 'self') AS user_name, session_id, task_id, set_at, coalesce(messages > 0, false) AS has_data,
    coalesce(sessions, 0) AS sessions, coalesce(messages, 0) AS messages, coalesce(tool_uses, 0) AS tool_uses,
    coalesce(errors, 0) AS errors, coalesce(tokens, 0) AS tokens, last_seen
FROM task_states LEFT JOIN {{task_totals}} USING (task_id)
QUALIFY row_number() OVER (PARTITION BY coalesce(user_name, 'self') ORDER BY set_at DESC, session_id DESC) = 1
