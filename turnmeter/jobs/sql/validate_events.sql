SELECT inbox_id, faults = '' AS is_valid, faults
FROM (
    SELECT inbox_id, concat_ws(',',
        CASE WHEN ts IS NOT NULL AND NOT (
            regexp_full_match(ts, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z') AND TRY_CAST(ts AS TIMESTAMP) IS NOT NULL
        ) THEN 'ts' END,
        CASE WHEN coalesce(source, '') NOT IN ('claude-code', 'cursor', 'other') THEN 'source' END,
        CASE WHEN coalesce(session_id, '') = '' THEN 'session_id' END,
        CASE WHEN coalesce(user_name, '') = '' THEN 'user_name' END,
        CASE WHEN coalesce(event, '') NOT IN (
            'session_start', 'prompt', 'tool_use', 'message', 'productivity', 'stop', 'error'
        ) THEN 'event' END,
        CASE WHEN tokens_in < 0 THEN 'tokens_in' END,
        CASE WHEN tokens_out < 0 THEN 'tokens_out' END,
        CASE WHEN cache_read < 0 THEN 'cache_read' END,
        CASE WHEN cache_write < 0 THEN 'cache_write' END,
        CASE WHEN cost_usd < 0 OR isnan(cost_usd) THEN 'cost_usd' END,
        CASE WHEN NOT json_valid(meta) THEN 'meta' WHEN json_type(meta) <> 'OBJECT' THEN 'meta' END
    ) AS faults
    FROM event_inbox
)
