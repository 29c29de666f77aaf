SELECT group_by, bucket, count(*) AS turns, ((2 * sum(latency_ms) + turns) // (2 * turns))::BIGINT AS avg_ms,
    list_sort(list(latency_ms))[(turns - 1) // 2 + 1] AS p50_ms,
    list_sort(list(latency_ms))[(turns - 1) * 95 // 100 + 1] AS p95_ms,
    max(latency_ms) AS max_ms
FROM (
    SELECT latency_ms, unnest(['day', 'model']) AS group_by, unnest([event_day::VARCHAR, model]) AS bucket
    FROM {{last_week_events}}
    WHERE latency_ms IS NOT NULL
)
GROUP BY group_by, bucket
