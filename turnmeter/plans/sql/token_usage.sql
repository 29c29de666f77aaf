SELECT group_by, bucket, sum(tokens_in)::BIGINT AS tokens_in, sum(tokens_out)::BIGINT AS tokens_out,
    sum(cache_read)::BIGINT AS cache_read, sum(cache_write)::BIGINT AS cache_write, sum(tokens)::BIGINT AS total,
    round(sum(coalesce(cost_usd, 0)::DECIMAL(38, 12)), 4)::DOUBLE AS cost_usd, count(*) AS messages
FROM (
    SELECT *, unnest(['day', 'model', 'source', 'user', 'project', 'task_id']) AS group_by,
        unnest([event_day::VARCHAR, model, source, user_name, project, task_id]) AS bucket
    FROM {{last_week_events}}
    WHERE event = 'message'
)
GROUP BY ALL
