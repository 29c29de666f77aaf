WITH candidates AS (
    SELECT session_id, task_id, how, set_at, 0 AS strength FROM task_states
    UNION ALL
    SELECT session_id, task_id, how, set_at, CASE WHEN how = 'explicit' THEN turn ELSE -turn END
    FROM {{task_offers}}
    WHERE feed = 1
)
SELECT session_id, c.task_id, c.how, c.set_at, task_states.task_id AS previous_task_id
FROM candidates c LEFT JOIN task_states USING (session_id)
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY strength DESC) = 1
