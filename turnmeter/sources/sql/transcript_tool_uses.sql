SELECT transcript_path, line_no, type_index AS tool_index, uuid || ':t' || type_index AS ext_id, session_id, ts,
    block ->> '$.name' AS tool, j ->> '$.message.model' AS model, branch_task AS task_id
FROM {{content_blocks}}
WHERE is_turn AND block_type = 'tool_use'
