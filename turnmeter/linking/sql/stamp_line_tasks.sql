SELECT transcript_path, line_no, l.session_id, coalesce(l.ts, landed_at) AS ts, coalesce(t.task_id, branch_task) AS task_id,
    CASE WHEN t.task_id IS NOT NULL THEN 'session' WHEN branch_task IS NOT NULL THEN 'branch' ELSE 'none' END AS origin
FROM {{parsed_lines}} l
LEFT JOIN {{task_timeline}} t
    ON t.session_id = l.session_id AND t.session_id <> 'unknown' AND valid_from <= coalesce(l.ts, landed_at)
    AND (valid_to IS NULL OR valid_to > coalesce(l.ts, landed_at))
WHERE role IN ('assistant', 'user')
