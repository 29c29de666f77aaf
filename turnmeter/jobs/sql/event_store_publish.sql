SELECT event_day, count(*) AS events, count(ext_id) AS keyed, count(*) - count(project) AS null_projects,
    sum(tokens)::BIGINT AS tokens, sum(strlen(meta))::BIGINT AS meta_bytes,
    min(event_id) AS first_event_id, max(event_id) AS last_event_id
FROM {{measured_events}}
GROUP BY event_day
