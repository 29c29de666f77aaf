WITH block_counts AS (
    SELECT transcript_path, line_no,
        count(*) FILTER (is_turn AND block_type = 'tool_use') AS calls,
        count(*) FILTER (role = 'user' AND block_type = 'tool_result' AND failed) AS failures
    FROM {{content_blocks}}
    GROUP BY ALL
), originals AS (
    SELECT transcript_path, line_no, is_turn, tokens, calls, failures
    FROM {{parsed_lines}} LEFT JOIN block_counts USING (transcript_path, line_no)
    WHERE is_turn OR failures > 0
    QUALIFY uuid IS NULL OR row_number() OVER (PARTITION BY uuid ORDER BY transcript_path, line_no) = 1
)
SELECT task_id, count(DISTINCT session_id) AS sessions, count(*) FILTER (is_turn) AS messages,
    coalesce(sum(calls), 0)::BIGINT AS tool_uses, coalesce(sum(failures), 0)::BIGINT AS errors,
    coalesce(sum(tokens) FILTER (is_turn), 0)::BIGINT AS tokens, min(ts) AS first_seen, max(ts) AS last_seen
FROM originals JOIN {{stamp_line_tasks}} USING (transcript_path, line_no)
GROUP BY task_id
