WITH spans AS (
    SELECT user_name, window_start, pulled_at
    FROM usage_pages
    WHERE window_start <= pulled_at AND CASE WHEN json_valid(body) THEN json_type(body, '$.usageEvents') = 'ARRAY' END
), uncovered AS (
    SELECT user_name, turn_end_id, max(pulled_at) FILTER (pulled_at < fired_at) AS gap_start,
        min(window_start) FILTER (window_start > fired_at) AS gap_end
    FROM turn_ends LEFT JOIN spans USING (user_name)
    WHERE user_name IS NOT NULL
    GROUP BY ALL
    HAVING count(*) FILTER (fired_at BETWEEN window_start AND pulled_at) = 0
)
SELECT user_name, gap_start, gap_end, count(*) AS turns FROM uncovered GROUP BY ALL
