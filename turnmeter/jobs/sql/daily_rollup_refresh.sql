SELECT event_day, source, project, model, count(*) AS events, count(*) FILTER (event = 'message') AS messages,
    count(*) FILTER (event = 'tool_use') AS tool_uses, count(*) FILTER (event = 'error') AS errors,
    coalesce(sum(tokens) FILTER (event = 'message'), 0)::BIGINT AS tokens,
    coalesce(sum(cost_usd) FILTER (event = 'message'), 0) AS cost_usd
FROM {{measured_events}}
GROUP BY ALL
