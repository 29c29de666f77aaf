WITH blocks AS {{content_blocks}}, calls AS (
    SELECT transcript_path, line_no, ts, block ->> '$.id' AS id, block ->> '$.name' AS tool
    FROM blocks
    WHERE role = 'assistant' AND block_type = 'tool_use' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY transcript_path, line_no, block_index) = 1
), results AS (
    SELECT *, block ->> '$.tool_use_id' AS id FROM blocks WHERE role = 'user' AND block_type = 'tool_result'
), outcomes AS (
    SELECT tool, r.failed AS went_wrong, CASE WHEN r.ts < c.ts THEN 0 ELSE epoch_ms(r.ts) - epoch_ms(c.ts) END AS ms
    FROM calls c LEFT JOIN results r ON r.id = c.id AND r.transcript_path = c.transcript_path AND r.line_no > c.line_no
    QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY r.line_no, r.block_index) = 1
)
SELECT tool, count(*) AS calls, count(went_wrong) AS answered, count(*) FILTER (went_wrong) AS failed,
    failed / nullif(answered, 0) AS error_rate,
    list(ms ORDER BY ms NULLS LAST)[(count(ms) - 1) // 2 + 1] AS p50_ms,
    list(ms ORDER BY ms NULLS LAST)[(count(ms) - 1) * 95 // 100 + 1] AS p95_ms
FROM outcomes
GROUP BY tool
