WITH turns AS (SELECT DISTINCT turn_end_id, conversation_id, fired_at FROM turn_ends), assigned AS (
    SELECT turn_end_id, ext_id, tokens, cost_usd
    FROM {{billed_requests}} JOIN turns USING (conversation_id)
    WHERE fired_at BETWEEN ts AND ts + INTERVAL 10 MINUTE
    QUALIFY row_number() OVER (PARTITION BY ext_id ORDER BY fired_at, turn_end_id) = 1
)
SELECT turn_end_id, count(ext_id) AS requests, coalesce(sum(tokens), 0)::BIGINT AS tokens, coalesce(sum(cost_usd), 0) AS cost_usd
FROM turns LEFT JOIN assigned USING (turn_end_id)
GROUP BY turn_end_id
