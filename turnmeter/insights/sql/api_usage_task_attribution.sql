WITH stops AS (
    SELECT * FROM usage_events WHERE source = 'cursor' AND event = 'stop' AND session_id <> 'unknown'
), matched AS (
    SELECT s.event_id IS NOT NULL AS has_turn, s.task_id, s.project, m.tokens, m.cost_usd
    FROM {{measured_events}} m LEFT JOIN stops s USING (session_id)
    WHERE m.source = 'cursor' AND m.event = 'message' AND m.task_id IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY m.event_id ORDER BY s.ts < m.ts, abs(epoch_us(s.ts) - epoch_us(m.ts)), s.event_id
    ) = 1
)
SELECT has_turn, task_id, project, count(*) AS messages, sum(tokens)::BIGINT AS tokens, coalesce(sum(cost_usd), 0) AS cost_usd
FROM matched
GROUP BY ALL
