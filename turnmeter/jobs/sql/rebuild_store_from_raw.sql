WITH stored AS (
    SELECT 'claude-code' AS source, 'message' AS event, coalesce(ts, landed_at) AS ts, tokens, 0::DOUBLE AS cost_usd
    FROM {{parsed_lines}}
    WHERE is_turn
    QUALIFY uuid IS NULL OR row_number() OVER (PARTITION BY uuid ORDER BY transcript_path, line_no) = 1
    UNION ALL
    SELECT 'cursor', 'message', ts, tokens, coalesce(cost_usd, 0) FROM {{billed_requests}}
    UNION ALL
    SELECT 'cursor', 'stop', ts, 0, 0 FROM {{turn_end_events}}
    UNION ALL
    SELECT 'cursor', 'productivity', ts, 0, 0 FROM {{productivity_events}}
)
SELECT source, ts::DATE AS event_day, count(*) FILTER (event = 'message') AS messages,
    count(*) FILTER (event = 'stop') AS stops, count(*) FILTER (event = 'productivity') AS productivity_rows,
    sum(tokens)::BIGINT AS tokens, sum(cost_usd) AS cost_usd
FROM stored
GROUP BY ALL
