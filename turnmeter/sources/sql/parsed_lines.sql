-- Every transcript line with its members, and the previous readable time in its file.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(raw_line) THEN CASE WHEN json_type(raw_line) = 'OBJECT' THEN raw_line::JSON END END AS j
    FROM transcript_lines
), members AS (
    SELECT transcript_path, line_no, coalesce(user_name, 'self') AS user_name, landed_at, raw_line, j,
        j ->> '$.uuid' AS uuid,
        coalesce(j ->> '$.sessionId', 'unknown') AS session_id,
        CASE WHEN regexp_full_match(j ->> '$.timestamp', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{3})?(Z|[+-]\d\d:\d\d)')
            THEN make_timestamp(epoch_us(TRY_CAST(j ->> '$.timestamp' AS TIMESTAMPTZ))) END AS ts,
        j ->> '$.message.role' AS role,
        coalesce((j ->> '$.message.role') = 'assistant' AND json_type(j, '$.message.usage') = 'OBJECT', false) AS is_turn,
        coalesce((j ->> '$.message.usage.input_tokens')::BIGINT, 0) AS tokens_in,
        coalesce((j ->> '$.message.usage.output_tokens')::BIGINT, 0) AS tokens_out,
        coalesce((j ->> '$.message.usage.cache_read_input_tokens')::BIGINT, 0) AS cache_read,
        coalesce((j ->> '$.message.usage.cache_creation_input_tokens')::BIGINT, 0) AS cache_write,
        list_distinct(regexp_extract_all(j ->> '$.gitBranch', '\b[A-Z][A-Z0-9]{1,9}-[0-9]+\b')) AS branch_ids
    FROM objects
)
SELECT *, tokens_in + tokens_out + cache_read + cache_write AS tokens,
    CASE WHEN len(branch_ids) = 1 THEN branch_ids[1] END AS branch_task,
    lag(ts IGNORE NULLS) OVER (PARTITION BY transcript_path ORDER BY line_no) AS previous_ts,
    CASE WHEN ts < previous_ts THEN 0 ELSE epoch_ms(ts) - epoch_ms(previous_ts) END AS latency_ms
FROM members
