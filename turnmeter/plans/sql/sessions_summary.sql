SELECT session_id, last(user_name ORDER BY ts, event_id) AS user_name, last(project ORDER BY ts, event_id) AS project,
    count(*) AS events, count(*) FILTER (event = 'tool_use') AS tool_uses, min(ts) AS started, max(ts) AS ended,
    (epoch_us(ended) - epoch_us(started)) // 1000000 AS duration_s
FROM {{last_week_events}}
GROUP BY session_id
ORDER BY started DESC, session_id
LIMIT 50
