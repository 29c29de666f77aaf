SELECT tool, count(*) AS uses
FROM {{last_week_events}}
WHERE event = 'tool_use' AND tool IS NOT NULL
GROUP BY tool
ORDER BY uses DESC, tool
LIMIT 10
