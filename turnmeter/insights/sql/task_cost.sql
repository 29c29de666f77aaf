SELECT *, total_usd / nullif(sum(total_usd) OVER (), 0) AS cost_share
FROM (
    SELECT task_id, count(*) AS messages, count(*) FILTER (cost_usd IS NULL AND list_cost IS NULL) AS unpriced_messages,
        coalesce(sum(cost_usd), 0) AS billed_usd, coalesce(sum(list_cost) FILTER (cost_usd IS NULL), 0) AS estimated_usd,
        billed_usd + estimated_usd AS total_usd
    FROM {{priced_messages}}
    GROUP BY task_id
)
