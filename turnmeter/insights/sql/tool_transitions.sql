SELECT tool, next_tool, count(*) AS transitions, count(DISTINCT session_id) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY tool) AS share
FROM (
    SELECT session_id, tool, lead(tool) OVER (PARTITION BY session_id ORDER BY ts, event_id) AS next_tool
    FROM usage_events
    WHERE event = 'tool_use' AND tool IS NOT NULL AND session_id <> 'unknown'
)
WHERE next_tool IS NOT NULL
GROUP BY tool, next_tool
