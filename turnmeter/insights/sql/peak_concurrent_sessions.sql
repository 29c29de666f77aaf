WITH spans AS (
    SELECT ts::DATE AS event_day, session_id, min(ts) AS opened, max(ts) AS closed
    FROM usage_events
    WHERE event <> 'productivity' AND session_id <> 'unknown'
    GROUP BY ALL
), crowds AS (
    SELECT event_day, a.session_id, a.opened, count(*) AS open_then
    FROM spans a JOIN spans b USING (event_day)
    WHERE a.opened BETWEEN b.opened AND b.closed
    GROUP BY ALL
)
SELECT event_day, count(*) AS sessions, max(open_then) AS peak, first(opened ORDER BY open_then DESC, opened) AS peak_at
FROM crowds
GROUP BY event_day
