SELECT project, (row_number() OVER (PARTITION BY project ORDER BY tokens DESC, session_id))::INT AS place,
    session_id, messages, tokens, tokens / nullif(sum(tokens) OVER (PARTITION BY project), 0) AS project_share
FROM (
    SELECT project, session_id, count(*) AS messages, sum(tokens)::BIGINT AS tokens
    FROM {{measured_events}}
    WHERE event = 'message' AND project IS NOT NULL AND session_id <> 'unknown'
    GROUP BY ALL
)
QUALIFY place <= 3
