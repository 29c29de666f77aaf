WITH pool AS (
    SELECT source, ext_id, session_id, event, task_id, model, cost_usd, event_id IS NOT NULL AS is_stored,
        [coalesce(tokens_in, 0), coalesce(tokens_out, 0), coalesce(cache_read, 0), coalesce(cache_write, 0)] AS counters
    FROM (SELECT * EXCLUDE (ts) FROM usage_events UNION ALL BY NAME SELECT * EXCLUDE (ts) FROM event_inbox)
    WHERE source IS NOT NULL AND ext_id IS NOT NULL
)
SELECT source, ext_id, count(*) AS copies,
    count(DISTINCT row(session_id, event, task_id, model, counters, cost_usd)) AS versions, bool_or(is_stored) AS in_store,
    min(list_sum(counters))::BIGINT AS min_tokens, max(list_sum(counters))::BIGINT AS max_tokens
FROM pool
GROUP BY source, ext_id
HAVING versions > 1
