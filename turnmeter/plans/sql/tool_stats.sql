WITH week AS {{last_week_events}}
SELECT 'summary' AS section, NULL::VARCHAR AS tool,
    count(*) FILTER (event = 'tool_use') AS uses, count(*) FILTER (event = 'error') AS errors,
    coalesce(sum((j ->> '$.web_search')::BIGINT) FILTER (event = 'message'), 0)::BIGINT AS web_search,
    coalesce(sum((j ->> '$.web_fetch')::BIGINT) FILTER (event = 'message'), 0)::BIGINT AS web_fetch,
    coalesce((20000 * errors + uses) // nullif(2 * uses, 0) / 10000, 0) AS error_rate
FROM week
UNION ALL BY NAME (
    SELECT 'tool' AS section, tool, count(*) AS uses
    FROM week
    WHERE event = 'tool_use' AND tool IS NOT NULL
    GROUP BY tool
    ORDER BY uses DESC, tool
    LIMIT 15
)
