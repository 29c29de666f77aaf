WITH sent AS (
    SELECT 'message' AS event, ext_id, page_id, place, ts, tokens, cost_usd, 0 AS lines_added FROM {{billing_rows}}
    UNION ALL
    SELECT 'productivity', ext_id, page_id, place, ts, 0, 0, lines_added FROM {{productivity_rows}}
), judged AS (
    SELECT *, row_number() OVER (PARTITION BY ext_id ORDER BY page_id, place) = 1
        AND NOT EXISTS (SELECT 1 FROM usage_events e WHERE e.source = 'cursor' AND e.ext_id = sent.ext_id) AS is_new
    FROM sent
)
SELECT event, ts::DATE AS event_day, count(*) AS sent, count(*) FILTER (is_new) AS written,
    coalesce(sum(tokens) FILTER (is_new), 0)::BIGINT AS tokens, coalesce(sum(cost_usd) FILTER (is_new), 0) AS cost_usd,
    coalesce(sum(lines_added) FILTER (is_new), 0)::BIGINT AS lines_added
FROM judged
GROUP BY ALL
