SELECT transcript_path, line_no, block_index, uuid || ':e' || block_index AS ext_id, session_id, ts,
    block ->> '$.tool_use_id' AS tool_use_id
FROM {{content_blocks}}
WHERE role = 'user' AND block_type = 'tool_result' AND failed
