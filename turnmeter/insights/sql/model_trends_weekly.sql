WITH weekly AS (
    SELECT date_trunc('week', ts)::DATE AS week_start, model, count(*) AS messages, sum(tokens)::BIGINT AS tokens,
        avg(((j ->> '$.stop_reason') = 'max_tokens')::INT) AS truncation_rate,
        avg(((j ->> '$.stop_reason') = 'refusal')::INT) AS refusal_rate
    FROM {{measured_events}}
    WHERE event = 'message'
    GROUP BY ALL
)
SELECT w.week_start, w.model, w.messages, w.tokens,
    w.tokens / nullif(sum(w.tokens) OVER (PARTITION BY w.week_start), 0) AS token_share,
    w.tokens - coalesce(earlier.tokens, 0) AS token_change, w.truncation_rate, w.refusal_rate
FROM weekly w
LEFT JOIN weekly earlier ON earlier.model IS NOT DISTINCT FROM w.model AND earlier.week_start = w.week_start - 7
