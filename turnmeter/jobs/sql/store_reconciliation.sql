WITH raw AS (
    SELECT 'claude-code' AS source, uuid AS ext_id, ts, [tokens_in, tokens_out, cache_read, cache_write] AS counters
    FROM {{parsed_lines}}
    WHERE is_turn AND uuid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY transcript_path, line_no) = 1
    UNION ALL
    SELECT 'cursor', ext_id, ts, [tokens_in, tokens_out, cache_read, cache_write]
    FROM {{billing_rows}} JOIN (SELECT page_id, pulled_at FROM usage_pages) USING (page_id)
    QUALIFY row_number() OVER (PARTITION BY ext_id ORDER BY pulled_at DESC, page_id DESC, place DESC) = 1
), stored AS (
    SELECT source, ext_id, [tokens_in, tokens_out, cache_read, cache_write] AS counters FROM usage_events
)
SELECT source, ts::DATE AS event_day,
    CASE WHEN s.counters IS NULL THEN 'missing' WHEN s.counters = r.counters THEN 'matched' ELSE 'differs' END AS status,
    count(*) AS messages, sum(list_sum(r.counters))::BIGINT AS raw_tokens,
    coalesce(sum(list_sum(s.counters)), 0)::BIGINT AS stored_tokens
FROM raw r LEFT JOIN stored s USING (source, ext_id)
GROUP BY ALL
