WITH results AS (
    SELECT transcript_path, line_no, block_index, failed
    FROM {{content_blocks}}
    WHERE role = 'user' AND block_type = 'tool_result'
    QUALIFY uuid IS NULL OR line_no = min(line_no) OVER (PARTITION BY transcript_path, uuid)
), runs AS (
    SELECT *, sum((NOT failed)::INT) OVER (PARTITION BY transcript_path ORDER BY line_no, block_index) AS successes,
        sum((NOT failed)::INT) OVER (PARTITION BY transcript_path) AS all_successes
    FROM results
)
SELECT transcript_path, min(line_no) AS first_line, first(block_index ORDER BY line_no, block_index) AS first_block,
    max(line_no) AS last_line, count(*) AS failures, successes < all_successes AS recovered
FROM runs
WHERE failed
GROUP BY transcript_path, successes, all_successes
HAVING failures >= 2
