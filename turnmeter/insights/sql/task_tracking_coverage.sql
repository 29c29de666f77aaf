WITH sessions AS (
    SELECT date_trunc('week', ts)::DATE AS week_start, project, nullif(session_id, 'unknown') AS session_id,
        sum(tokens) AS spent, sum(CASE WHEN task_id IS NULL THEN 0 ELSE tokens END) AS tracked, count(DISTINCT task_id) AS tasks
    FROM {{measured_events}}
    WHERE event = 'message'
    GROUP BY ALL
)
SELECT week_start, project, sum(spent)::BIGINT AS tokens, sum(tracked)::BIGINT AS tracked_tokens,
    tracked_tokens / nullif(tokens, 0) AS tracked_share, count(session_id) AS sessions,
    count(session_id) FILTER (tasks = 0) AS untracked_sessions, count(session_id) FILTER (tasks > 1) AS multi_task_sessions
FROM sessions
GROUP BY week_start, project
