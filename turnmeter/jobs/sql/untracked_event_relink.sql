SELECT coalesce(e.task_id, s.task_id) AS task_id, count(*) AS events, sum(e.tokens)::BIGINT AS tokens,
    count(s.task_id) AS relinked_events, coalesce(sum(e.tokens) FILTER (s.task_id IS NOT NULL), 0)::BIGINT AS relinked_tokens
FROM {{measured_events}} e
LEFT JOIN task_states s ON s.session_id = CASE WHEN e.task_id IS NULL THEN nullif(e.session_id, 'unknown') END
GROUP BY ALL
