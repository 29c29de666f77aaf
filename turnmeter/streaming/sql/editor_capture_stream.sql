WITH stored AS (
    SELECT user_name, 'stop' AS event, session_id, 0 AS tokens FROM {{turn_end_events}}
    UNION ALL
    SELECT user_name, 'message', coalesce(conversation_id, 'unknown'), tokens
    FROM {{billing_rows}}
    WHERE is_own
    QUALIFY row_number() OVER (PARTITION BY ext_id ORDER BY page_id, place) = 1
    UNION ALL
    SELECT user_name, 'productivity', day_text, 0
    FROM {{productivity_rows}}
    QUALIFY row_number() OVER (PARTITION BY ext_id ORDER BY page_id, place) = 1
)
SELECT user_name, event, count(*) AS events, count(DISTINCT session_id) AS sessions, sum(tokens)::BIGINT AS tokens
FROM stored
GROUP BY ALL
