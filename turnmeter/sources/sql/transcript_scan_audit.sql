SELECT transcript_path, count(*) AS total_lines,
    count(*) FILTER (regexp_full_match(raw_line, '[\t-\r\x{FEFF}\p{Z}]*')) AS blank,
    total_lines - blank - count(j) AS broken,
    count(j) AS parsed,
    count(j) - count(uuid) AS without_uuid,
    sum(strlen(raw_line) + 1)::BIGINT AS bytes_read,
    arg_max(ts, line_no) FILTER (ts IS NOT NULL) AS last_ts
FROM {{parsed_lines}}
GROUP BY transcript_path
