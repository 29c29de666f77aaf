SELECT batch_id, count(*) AS received, count(*) FILTER (NOT is_valid) AS rejected,
    count(*) FILTER (is_valid AND appended.ts IS NULL) AS duplicates, count(appended.ts) AS inserted
FROM event_inbox
JOIN {{validate_events}} USING (inbox_id)
LEFT JOIN {{event_store_append}} appended USING (inbox_id)
GROUP BY batch_id
