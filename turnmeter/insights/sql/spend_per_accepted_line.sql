SELECT email, count(*) FILTER (event = 'message') AS messages,
    coalesce(sum(e.tokens) FILTER (event = 'message'), 0)::BIGINT AS tokens,
    coalesce(sum(e.cost_usd) FILTER (event = 'message'), 0) AS cost_usd,
    count(*) FILTER (event = 'productivity') AS productivity_rows,
    coalesce(sum((j ->> '$.acceptedLinesAdded')::BIGINT) FILTER (event = 'productivity'), 0)::BIGINT AS lines_accepted,
    coalesce(sum(e.cost_usd) FILTER (event = 'message'), 0) / nullif(lines_accepted, 0) AS usd_per_line
FROM (
    SELECT *, CASE event WHEN 'message' THEN j ->> '$.cursorEmail' WHEN 'productivity' THEN j ->> '$.email' END AS email
    FROM {{measured_events}}
    WHERE source = 'cursor'
) e
WHERE email <> ''
GROUP BY email
