SELECT date_trunc('hour', ts) AS hour_start, model, count(*) AS requests, sum(tokens)::BIGINT AS tokens,
    coalesce(sum(cost_usd), 0) AS cost_usd
FROM {{billed_requests}}
GROUP BY ALL
