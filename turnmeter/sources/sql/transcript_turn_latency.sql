SELECT transcript_path, line_no, ts, previous_ts, latency_ms FROM {{parsed_lines}} WHERE is_turn
