SELECT group_by, bucket,
    sum((j ->> '$.linesAdded')::BIGINT)::BIGINT AS lines_added,
    sum((j ->> '$.acceptedLinesAdded')::BIGINT)::BIGINT AS lines_accepted,
    sum((j ->> '$.tabsShown')::BIGINT)::BIGINT AS tabs_shown,
    sum((j ->> '$.tabsAccepted')::BIGINT)::BIGINT AS tabs_accepted,
    sum((j ->> '$.accepts')::BIGINT)::BIGINT AS accepts,
    sum((j ->> '$.rejects')::BIGINT)::BIGINT AS rejects,
    (2000 * coalesce(lines_accepted, 0) + lines_added) // nullif(2 * lines_added, 0) / 1000 AS line_accept_rate,
    (2000 * coalesce(tabs_accepted, 0) + tabs_shown) // nullif(2 * tabs_shown, 0) / 1000 AS tab_accept_rate
FROM (
    SELECT j, unnest(['day', 'user']) AS group_by, unnest([j ->> '$.day', j ->> '$.email']) AS bucket
    FROM {{last_week_events}}
    WHERE event = 'productivity'
)
GROUP BY group_by, bucket
