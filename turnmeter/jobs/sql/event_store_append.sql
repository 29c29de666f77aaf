SELECT inbox_id, coalesce(TRY_CAST(ts AS TIMESTAMP), received_at) AS ts, source, session_id, user_name, event,
    tool, project, task_id, model, coalesce(tokens_in, 0) AS tokens_in, coalesce(tokens_out, 0) AS tokens_out,
    coalesce(cache_read, 0) AS cache_read, coalesce(cache_write, 0) AS cache_write, cost_usd, ext_id,
    coalesce(meta, '{}') AS meta
FROM event_inbox i JOIN {{validate_events}} USING (inbox_id)
WHERE is_valid AND NOT EXISTS (SELECT 1 FROM usage_events e WHERE e.source = i.source AND e.ext_id = i.ext_id)
QUALIFY ext_id IS NULL OR row_number() OVER (PARTITION BY source, ext_id ORDER BY inbox_id) = 1
