WITH notices AS (
    SELECT *, nullif(workspace_roots[1], '') AS root,
        list_distinct(regexp_extract_all(branch, '\b[A-Z][A-Z0-9]{1,9}-[0-9]+\b')) AS ids
    FROM turn_ends
)
SELECT 'cursor-turn:' || coalesce(generation_id, coalesce(conversation_id, 'undefined') || ':' || epoch_us(fired_at) // 1000) AS ext_id,
    turn_end_id, fired_at AS ts, coalesce(conversation_id, 'unknown') AS session_id,
    coalesce(user_name, 'self') AS user_name, model, status, string_split(root, '/')[-1] AS project,
    CASE WHEN root IS NOT NULL AND len(ids) = 1 THEN ids[1] END AS task_id
FROM notices
QUALIFY row_number() OVER (PARTITION BY ext_id ORDER BY turn_end_id) = 1
