WITH spent AS (
    SELECT project, event_day - DATE '2025-06-05' AS day_no, tokens
    FROM {{measured_events}}
    WHERE event = 'message' AND event_day BETWEEN DATE '2025-06-05' AND DATE '2025-07-30'
), daily AS (
    SELECT project, day_no, day_no % 7 AS weekday_no, sum(tokens)::DOUBLE AS tokens
    FROM (SELECT * FROM spent UNION ALL SELECT project, unnest(range(56)), 0 FROM (SELECT DISTINCT project FROM spent))
    GROUP BY ALL
), weekdays AS (
    SELECT project, weekday_no, avg(tokens) AS mean_tokens, avg(day_no) AS mean_day,
        avg(regr_slope(tokens, day_no)) OVER (PARTITION BY project) AS slope
    FROM daily
    GROUP BY project, weekday_no
)
SELECT project, DATE '2025-07-31' + weekday_no::INT AS forecast_day, CASE WHEN fitted < 0.001 THEN 0 ELSE fitted END AS forecast_tokens
FROM (SELECT *, mean_tokens + slope * (56 + weekday_no - mean_day) AS fitted FROM weekdays)
