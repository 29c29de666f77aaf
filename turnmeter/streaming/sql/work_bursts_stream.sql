WITH gaps AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_name ORDER BY ts) + INTERVAL 30 MINUTE, false) AS follows_gap
    FROM {{measured_events}}
    WHERE event <> 'productivity'
)
SELECT user_name, min(ts) AS started, max(ts) AS ended, count(*) AS events,
    count(*) FILTER (event = 'tool_use') AS tool_uses, sum(tokens)::BIGINT AS tokens
FROM (SELECT *, sum(follows_gap::INT) OVER (PARTITION BY user_name ORDER BY ts) AS burst FROM gaps)
GROUP BY user_name, burst
