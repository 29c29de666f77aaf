WITH pages AS (
    SELECT 'usage_pages' AS feed, CASE WHEN json_valid(body) THEN body -> '$.usageEvents' END AS entries FROM usage_pages
    UNION ALL
    SELECT 'daily_pages', CASE WHEN json_valid(body) THEN body -> '$.data' END FROM daily_pages
), verdicts AS (
    SELECT feed, 'broken page' AS reason FROM pages WHERE json_type(entries) IS DISTINCT FROM 'ARRAY'
    UNION ALL
    SELECT feed, CASE
        WHEN feed = 'usage_pages' AND NOT regexp_full_match(coalesce(r ->> '$.timestamp', ''), '[0-9]{1,13}')
            THEN 'unreadable timestamp'
        WHEN feed = 'daily_pages' AND ((r ->> '$.userId') IS NULL OR (r ->> '$.day') IS NULL) THEN 'no userId or day'
    END
    FROM (SELECT feed, unnest(json_extract(entries, '$[*]')) AS r FROM pages)
    UNION ALL
    SELECT 'event_inbox', nullif(faults, '') FROM {{validate_events}}
    UNION ALL
    SELECT 'transcript_lines',
        CASE WHEN j IS NULL AND regexp_matches(raw_line, '[^\t-\r\x{FEFF}\p{Z}]') THEN 'line is not a JSON object' END
    FROM {{parsed_lines}}
), faults AS (
    SELECT feed, unnest(string_split(reason, ',')) AS reason, count(*) OVER (PARTITION BY feed) AS all_records FROM verdicts
)
SELECT feed, reason, count(*) AS records, count(*) / all_records AS share
FROM faults
GROUP BY feed, reason, all_records
