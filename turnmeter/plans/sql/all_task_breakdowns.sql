WITH linked AS (SELECT * FROM {{measured_events}} WHERE task_id IS NOT NULL)
SELECT task_id, 'model' AS section,
    (row_number() OVER (PARTITION BY task_id ORDER BY sum(tokens) DESC, model NULLS LAST))::INT AS place,
    model AS name, count(*) AS events, sum(tokens)::BIGINT AS tokens
FROM linked
WHERE event = 'message'
GROUP BY task_id, model
UNION ALL
SELECT task_id, 'tool', (row_number() OVER (PARTITION BY task_id ORDER BY count(*) DESC, tool))::INT AS place,
    tool, count(*), NULL
FROM linked
WHERE event = 'tool_use' AND tool IS NOT NULL
GROUP BY task_id, tool
QUALIFY place <= 8
