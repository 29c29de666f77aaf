SELECT j ->> '$.stop_reason' AS stop_reason, count(*) AS messages
FROM {{last_week_events}}
WHERE event = 'message'
GROUP BY ALL
