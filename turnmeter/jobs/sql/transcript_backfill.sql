WITH blocks AS {{content_blocks}}, sent AS (
    SELECT transcript_path, line_no, 'message' AS event, uuid AS ext_id, session_id, ts, branch_task AS task_id,
        NULL::VARCHAR AS tool, tokens, latency_ms
    FROM {{parsed_lines}}
    WHERE is_turn
    UNION ALL
    SELECT transcript_path, line_no, 'tool_use', uuid || ':t' || type_index, session_id, ts, branch_task, block ->> '$.name', 0, NULL
    FROM blocks
    WHERE is_turn AND block_type = 'tool_use'
    UNION ALL
    SELECT transcript_path, line_no, 'error', uuid || ':e' || block_index, session_id, ts, branch_task, NULL, 0, NULL
    FROM blocks
    WHERE role = 'user' AND block_type = 'tool_result' AND failed
)
SELECT * REPLACE (coalesce(ts, TIMESTAMP '2025-07-31 12:00:00') AS ts)
FROM sent
WHERE ends_with(transcript_path, '.jsonl')
    AND NOT EXISTS (SELECT 1 FROM usage_events e WHERE e.source = 'claude-code' AND e.ext_id = sent.ext_id)
QUALIFY ext_id IS NULL OR row_number() OVER (PARTITION BY ext_id ORDER BY transcript_path, line_no) = 1
