SELECT date_trunc('month', ts)::DATE AS month_start, source, model, count(*) AS messages, sum(tokens)::BIGINT AS tokens,
    sum(list_cost) AS list_usd, count(cost_usd) AS billed_messages, sum(cost_usd) AS billed_usd,
    sum(cost_usd) / nullif(sum(list_cost) FILTER (cost_usd IS NOT NULL), 0) AS billed_to_list
FROM {{priced_messages}}
GROUP BY ALL
