SELECT source, event, m.key AS member,
    CASE WHEN m.type = 'VARCHAR' THEN 'string' WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(m.type) END AS json_type,
    count(*) AS events, min(ts) AS first_seen, max(ts) AS last_seen
FROM (SELECT * FROM {{measured_events}} WHERE json_type(j) = 'OBJECT') e, json_each(e.j) m
GROUP BY ALL
