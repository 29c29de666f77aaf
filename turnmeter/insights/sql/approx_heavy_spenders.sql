WITH spent AS (
    SELECT *, (sum(tokens) OVER ())::BIGINT AS all_tokens FROM {{measured_events}} WHERE event = 'message' AND tokens > 0
)
SELECT dimension, name, sum(amount)::BIGINT AS tokens, all_tokens
FROM (
    SELECT tokens AS amount, all_tokens, unnest(['session', 'user', 'project', 'task']) AS dimension,
        unnest([session_id, user_name, project, task_id]) AS name
    FROM spent
)
WHERE name IS NOT NULL
GROUP BY dimension, name, all_tokens
HAVING 100 * sum(amount) >= all_tokens
