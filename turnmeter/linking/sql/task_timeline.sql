SELECT session_id, (row_number() OVER in_order)::INT AS seq, task_id, how,
    set_at AS valid_from, lead(set_at) OVER in_order AS valid_to
FROM {{task_offers}}
WHERE how = 'explicit' OR turn = 1
WINDOW in_order AS (PARTITION BY session_id ORDER BY turn)
