SELECT ext_id, page_id, ts, coalesce(conversation_id, 'unknown') AS session_id, model,
    tokens_in, tokens_out, cache_read, cache_write, cost_usd, email, kind, is_headless
FROM {{billing_rows}}
WHERE is_own
QUALIFY row_number() OVER (PARTITION BY ext_id ORDER BY page_id, place) = 1
