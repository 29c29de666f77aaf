SELECT group_by, bucket, count(*) AS events
FROM (
    SELECT unnest(['day', 'user', 'project', 'task_id', 'tool', 'source', 'event']) AS group_by,
        unnest([event_day::VARCHAR, user_name, project, task_id, tool, source, event]) AS bucket
    FROM {{last_week_events}}
)
GROUP BY ALL
