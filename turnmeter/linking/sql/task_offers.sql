-- Every start and prompt that offers a task, once, numbered in the order in which they apply.
WITH starts AS (
    SELECT DISTINCT start_id, session_id, fired_at,
        list_sort(list_distinct(regexp_extract_all(task_file_text, '\b[A-Z][A-Z0-9]{1,9}-[0-9]+\b'))) AS file_ids,
        list_sort(list_distinct(regexp_extract_all(branch, '\b[A-Z][A-Z0-9]{1,9}-[0-9]+\b'))) AS branch_ids,
        CASE WHEN len(file_ids) = 1 THEN file_ids[1]
            ELSE nullif(regexp_extract(task_file_text, '[^\t-\r\x{FEFF}\p{Z}]+'), '') END AS file_task
    FROM session_starts
), offers AS (
    SELECT coalesce(session_id, 'unknown') AS session_id, fired_at AS set_at, 0 AS feed, start_id AS id,
        coalesce(file_task, CASE WHEN len(branch_ids) = 1 THEN branch_ids[1] END) AS task_id,
        CASE WHEN file_task IS NULL THEN 'branch' ELSE 'file' END AS how
    FROM starts
    UNION
    SELECT coalesce(session_id, 'unknown'), fired_at, 1, prompt_id, coalesce(marked_task, mentioned_task),
        CASE WHEN marked_task IS NULL THEN 'prompt' ELSE 'explicit' END
    FROM user_prompts JOIN {{prompt_task_ids}} USING (prompt_id)
)
SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY set_at, feed, id) AS turn
FROM offers
WHERE task_id IS NOT NULL
