WITH found AS (
    SELECT prompt_id, prompt, list_distinct(regexp_extract_all(prompt, '\b[A-Z][A-Z0-9]{1,9}-[0-9]+\b')) AS ids,
        translate(regexp_replace(prompt, '[\t-\r\x{FEFF}\p{Z}]', ' ', 'g'),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain
    FROM user_prompts
)
SELECT DISTINCT prompt_id, coalesce(len(ids), 0)::INT AS distinct_ids,
    CASE WHEN len(ids) = 1 THEN ids[1] END AS mentioned_task,
    nullif(regexp_extract(plain, '(# *TASK|TASK *:|TAREFA *:) *([A-Z][A-Z0-9]{1,9}-[0-9]+)', 2), '') AS marked_task
FROM found
