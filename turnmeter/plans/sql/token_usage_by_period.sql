SELECT period, source, sum(tokens_in)::BIGINT AS tokens_in, sum(tokens_out)::BIGINT AS tokens_out,
    sum(cache_read)::BIGINT AS cache_read, sum(cache_write)::BIGINT AS cache_write, sum(tokens)::BIGINT AS total,
    round(sum(coalesce(cost_usd, 0)::DECIMAL(38, 12)), 4)::DOUBLE AS cost_usd, count(*) AS messages
FROM {{measured_events}} JOIN {{period_starts}} ON event_day >= first_day
WHERE event = 'message'
GROUP BY ALL
