SELECT *, (tokens_in * usd_in + tokens_out * usd_out + cache_read * usd_cache_read + cache_write * usd_cache_write) / 1e6 AS list_cost
FROM {{measured_events}} LEFT JOIN model_prices USING (model)
WHERE event = 'message'
