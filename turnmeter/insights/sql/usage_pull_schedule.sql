WITH RECURSIVE turns AS (
    SELECT DISTINCT turn_end_id, coalesce(user_name, 'self') AS user_name, fired_at FROM turn_ends
), successors AS MATERIALIZED (
    SELECT DISTINCT user_name, fired_at, min(fired_at) OVER (
        PARTITION BY user_name ORDER BY fired_at RANGE BETWEEN INTERVAL 120 SECOND FOLLOWING AND UNBOUNDED FOLLOWING
    ) AS next_pull
    FROM turns
), pulls AS (
    SELECT user_name, min(fired_at) AS window_end FROM turns GROUP BY user_name
    UNION ALL
    SELECT s.user_name, next_pull FROM pulls p JOIN successors s ON s.user_name = p.user_name AND s.fired_at = p.window_end
)
SELECT first(turn_end_id ORDER BY fired_at, turn_end_id) AS turn_end_id, user_name,
    window_end - INTERVAL 30 MINUTE AS window_start, window_end, count(*) - 1 AS throttled
FROM pulls JOIN turns USING (user_name)
WHERE fired_at >= window_end AND fired_at < window_end + INTERVAL 120 SECOND
GROUP BY user_name, window_end
