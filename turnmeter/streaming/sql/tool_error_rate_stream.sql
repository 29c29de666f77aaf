SELECT window_start, project, count(*) FILTER (event = 'tool_use') AS tool_uses, count(*) FILTER (event = 'error') AS errors,
    coalesce(errors / nullif(tool_uses, 0), 0) AS error_rate, tool_uses >= 10 AND 5 * errors >= tool_uses AS alert
FROM (
    SELECT project, event, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM usage_events
    WHERE event IN ('tool_use', 'error')
)
GROUP BY window_start, project
