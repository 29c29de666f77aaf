-- Every productivity row with a person and a day, as often as it landed.
WITH lists AS (
    SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN json_extract(body, '$.data[*]') END AS entries
    FROM daily_pages
), entries AS (
    SELECT page_id, user_name, pulled_at, unnest(entries) AS r, unnest(range(len(entries))) AS place FROM lists
)
SELECT page_id, place, coalesce(user_name, 'self') AS user_name, pulled_at,
    r ->> '$.userId' AS api_user_id, r ->> '$.day' AS day_text,
    'cursor-daily:' || api_user_id || ':' || day_text AS ext_id,
    CASE WHEN json_type(r, '$.date') IN ('BIGINT', 'UBIGINT') THEN make_timestamp((r ->> '$.date')::BIGINT * 1000)
        WHEN (r ->> '$.date') IS NOT NULL THEN make_timestamp(epoch_us((r ->> '$.date')::TIMESTAMPTZ))
        ELSE day_text::TIMESTAMP END AS ts,
    r ->> '$.mostUsedModel' AS model, r ->> '$.email' AS email,
    coalesce((r ->> '$.totalLinesAdded')::BIGINT, 0) AS lines_added,
    coalesce((r ->> '$.totalLinesDeleted')::BIGINT, 0) AS lines_deleted,
    coalesce((r ->> '$.acceptedLinesAdded')::BIGINT, 0) AS accepted_lines_added,
    coalesce((r ->> '$.acceptedLinesDeleted')::BIGINT, 0) AS accepted_lines_deleted,
    coalesce((r ->> '$.totalApplies')::BIGINT, 0) AS applies,
    coalesce((r ->> '$.totalAccepts')::BIGINT, 0) AS accepts,
    coalesce((r ->> '$.totalRejects')::BIGINT, 0) AS rejects,
    coalesce((r ->> '$.totalTabsShown')::BIGINT, 0) AS tabs_shown,
    coalesce((r ->> '$.totalTabsAccepted')::BIGINT, 0) AS tabs_accepted,
    coalesce((r ->> '$.chatRequests')::BIGINT, 0) AS chat_requests,
    coalesce((r ->> '$.agentRequests')::BIGINT, 0) AS agent_requests,
    coalesce((r ->> '$.composerRequests')::BIGINT, 0) AS composer_requests
FROM entries
WHERE (r ->> '$.userId') IS NOT NULL AND (r ->> '$.day') IS NOT NULL
