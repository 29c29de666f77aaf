WITH calls AS (
    SELECT transcript_path, line_no, list(block ->> '$.name' ORDER BY block_index) AS names
    FROM {{content_blocks}}
    WHERE block_type = 'tool_use'
    GROUP BY ALL
)
SELECT transcript_path, line_no, uuid AS ext_id, session_id, user_name, ts,
    string_split(rtrim(nullif(j ->> '$.cwd', ''), '/'), '/')[-1] AS project,
    j ->> '$.message.model' AS model, tokens_in, tokens_out, cache_read, cache_write,
    j ->> '$.message.stop_reason' AS stop_reason,
    coalesce(len(names), 0)::INT AS n_tools, coalesce(names, []) AS tools,
    coalesce((j ->> '$.message.usage.server_tool_use.web_search_requests')::BIGINT, 0) AS web_search,
    coalesce((j ->> '$.message.usage.server_tool_use.web_fetch_requests')::BIGINT, 0) AS web_fetch,
    j ->> '$.message.usage.service_tier' AS service_tier, j ->> '$.gitBranch' AS git_branch
FROM {{parsed_lines}} LEFT JOIN calls USING (transcript_path, line_no)
WHERE is_turn
