WITH summary AS (SELECT * FROM {{all_task_summaries}} WHERE task_id = 'CORE-1')
SELECT 'summary' AS section, task_id AS name, * EXCLUDE (task_id) FROM summary
UNION ALL BY NAME
SELECT section, name, tokens,
    CASE WHEN section = 'model' THEN events END AS messages, CASE WHEN section = 'tool' THEN events END AS tool_uses
FROM {{all_task_breakdowns}}
WHERE task_id IN (SELECT task_id FROM summary)
