SELECT transcript_path, line_no, uuid AS ext_id, s.session_id, s.ts, task_id, tokens, latency_ms
FROM {{parsed_lines}} JOIN {{stamp_line_tasks}} s USING (transcript_path, line_no)
WHERE is_turn
QUALIFY uuid IS NULL OR row_number() OVER (PARTITION BY uuid ORDER BY landed_at, transcript_path, line_no) = 1
