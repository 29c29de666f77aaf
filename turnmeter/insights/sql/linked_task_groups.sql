WITH RECURSIVE worked_on AS (
    SELECT DISTINCT task_id, session_id FROM usage_events WHERE task_id IS NOT NULL AND session_id <> 'unknown'
), links AS (
    SELECT DISTINCT a.task_id, b.task_id AS other FROM worked_on a JOIN worked_on b USING (session_id)
), tasks AS {{task_totals}}, reachable AS (
    SELECT task_id, task_id AS reached FROM tasks
    UNION
    SELECT r.task_id, other FROM reachable r JOIN links ON links.task_id = r.reached
)
SELECT task_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_tasks, tokens,
    (sum(tokens) OVER (PARTITION BY group_id))::BIGINT AS group_tokens
FROM tasks JOIN (SELECT task_id, min(reached) AS group_id FROM reachable GROUP BY task_id) USING (task_id)
