SELECT task_id, count(DISTINCT session_id) AS sessions, count(*) FILTER (event = 'message') AS messages,
    count(*) FILTER (event = 'tool_use') AS tool_uses, count(*) FILTER (event = 'error') AS errors,
    sum(tokens_in)::BIGINT AS tokens_in, sum(tokens_out)::BIGINT AS tokens_out,
    sum(cache_read)::BIGINT AS cache_read, sum(cache_write)::BIGINT AS cache_write, sum(tokens)::BIGINT AS tokens,
    min(ts) AS first_seen, max(ts) AS last_seen, count(DISTINCT event_day) AS days_active,
    coalesce((2000 * errors + tool_uses) // nullif(2 * tool_uses, 0) / 10, 0) AS error_pct,
    list(latency_ms ORDER BY latency_ms NULLS LAST)[(count(latency_ms) - 1) // 2 + 1] AS p50_ms,
    list(latency_ms ORDER BY latency_ms NULLS LAST)[(count(latency_ms) - 1) * 95 // 100 + 1] AS p95_ms,
    ((2 * sum(latency_ms) + count(latency_ms)) // nullif(2 * count(latency_ms), 0))::BIGINT AS avg_ms
FROM {{measured_events}}
WHERE task_id IS NOT NULL
GROUP BY task_id
HAVING messages > 0
