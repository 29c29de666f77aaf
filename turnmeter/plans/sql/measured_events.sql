-- The events with their day, tokens, meta object and latency.
SELECT *, ts::DATE AS event_day, tokens_in + tokens_out + cache_read + cache_write AS tokens,
    CASE WHEN json_valid(meta) THEN meta::JSON END AS j,
    CASE WHEN event = 'message' THEN (j ->> '$.latency_ms')::BIGINT END AS latency_ms
FROM usage_events
