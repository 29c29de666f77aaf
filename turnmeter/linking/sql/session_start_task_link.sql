WITH links AS (
    SELECT session_id, task_id, how, set_at, 'kept' AS outcome FROM task_states
    UNION ALL
    SELECT session_id, task_id, how, set_at, 'linked'
    FROM {{task_offers}}
    WHERE feed = 0 AND session_id NOT IN (SELECT session_id FROM task_states)
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY turn) = 1
)
SELECT session_id, task_id, how, set_at, coalesce(outcome, 'unresolved') AS outcome
FROM (SELECT DISTINCT coalesce(session_id, 'unknown') AS session_id FROM session_starts)
LEFT JOIN links USING (session_id)
