SELECT user_name, task_id, count(*) AS events, count(DISTINCT session_id) AS sessions,
    coalesce(sum(gap_us // 1000) FILTER (gap_us <= 1800000000), 0)::BIGINT AS active_ms
FROM (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY session_id ORDER BY ts, event_id) AS gap_us
    FROM usage_events
    WHERE event <> 'productivity' AND session_id <> 'unknown'
)
GROUP BY ALL
