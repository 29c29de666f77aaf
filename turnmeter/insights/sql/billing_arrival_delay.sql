WITH requests AS (
    SELECT ts::DATE AS event_day, greatest((epoch_us(min(pulled_at)) - epoch_us(ts)) // 1000, 0) AS delay_ms
    FROM {{billing_rows}} JOIN usage_pages USING (page_id)
    GROUP BY ext_id, ts
)
SELECT event_day, count(*) AS requests, count(*) FILTER (delay_ms > 1800000) AS beyond_lookback,
    list_sort(list(delay_ms))[(count(*) - 1) // 2 + 1] AS p50_ms,
    list_sort(list(delay_ms))[(count(*) - 1) * 95 // 100 + 1] AS p95_ms,
    max(delay_ms) AS max_ms
FROM requests
GROUP BY event_day
