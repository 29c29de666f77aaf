-- Every billing row with a readable timestamp, as often as it landed.
WITH lists AS (
    SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN json_extract(body, '$.usageEvents[*]') END AS entries
    FROM usage_pages
), entries AS (
    SELECT page_id, user_name, owner_email, unnest(entries) AS r, unnest(range(len(entries))) AS place FROM lists
)
SELECT page_id, place, coalesce(user_name, 'self') AS user_name,
    r ->> '$.conversationId' AS conversation_id, r ->> '$.model' AS model, r ->> '$.userEmail' AS email,
    'cursor:' || left(sha1(concat(
        r ->> '$.timestamp', '|', conversation_id, '|', model, '|', email, '|', r ->> '$.chargedCents'
    )), 24) AS ext_id,
    make_timestamp(TRY_CAST(r ->> '$.timestamp' AS BIGINT) * 1000) AS ts,
    coalesce((r ->> '$.tokenUsage.inputTokens')::BIGINT, 0) AS tokens_in,
    coalesce((r ->> '$.tokenUsage.outputTokens')::BIGINT, 0) AS tokens_out,
    coalesce((r ->> '$.tokenUsage.cacheReadTokens')::BIGINT, 0) AS cache_read,
    coalesce((r ->> '$.tokenUsage.cacheWriteTokens')::BIGINT, 0) AS cache_write,
    tokens_in + tokens_out + cache_read + cache_write AS tokens,
    (r ->> '$.chargedCents')::DOUBLE / 100 AS cost_usd,
    r ->> '$.kind' AS kind, (r ->> '$.isHeadless')::BOOLEAN AS is_headless,
    coalesce(nullif(email, '') = nullif(owner_email, ''), true) AS is_own
FROM entries
WHERE regexp_full_match(r ->> '$.timestamp', '[0-9]{1,13}')
