SELECT project, model, count(*) AS messages, count(*) FILTER (cache_read = 0 AND cache_write > 0) AS cold_messages,
    sum(tokens_in + cache_read + cache_write)::BIGINT AS prompt_tokens, sum(cache_read) / nullif(prompt_tokens, 0) AS hit_rate,
    sum((cache_read * (usd_in - usd_cache_read) + cache_write * (usd_in - usd_cache_write)) / 1e6) AS saved_usd
FROM {{priced_messages}}
GROUP BY project, model
