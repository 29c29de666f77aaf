WITH active AS (SELECT DISTINCT user_name, ts::DATE AS active_day FROM usage_events WHERE event <> 'productivity')
SELECT event_day, count(DISTINCT user_name) FILTER (active_day = event_day) AS users_1d,
    count(DISTINCT user_name) FILTER (active_day > event_day - 7) AS users_7d, count(DISTINCT user_name) AS users_30d
FROM (SELECT DISTINCT active_day AS event_day FROM active)
JOIN active ON active_day BETWEEN event_day - 29 AND event_day
GROUP BY event_day
