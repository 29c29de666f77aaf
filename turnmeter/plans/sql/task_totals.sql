SELECT task_id, count(DISTINCT session_id) AS sessions, count(*) FILTER (event = 'message') AS messages,
    count(*) FILTER (event = 'tool_use') AS tool_uses, count(*) FILTER (event = 'error') AS errors,
    sum(tokens)::BIGINT AS tokens, min(ts) AS first_seen, max(ts) AS last_seen
FROM {{measured_events}}
WHERE task_id IS NOT NULL
GROUP BY task_id
