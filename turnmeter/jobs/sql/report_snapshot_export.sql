WITH lengths AS (
    SELECT period,
        count(DISTINCT event_day) AS usage_counts,
        count(DISTINCT event_day) FILTER (event = 'message') AS token_usage,
        count(DISTINCT event_day) FILTER (latency_ms IS NOT NULL) AS latency_stats,
        least(count(DISTINCT tool) FILTER (event = 'tool_use'), 10) AS top_tools,
        least(count(DISTINCT tool) FILTER (event = 'tool_use'), 15) AS tool_stats,
        least(count(DISTINCT session_id), 50) AS sessions_summary,
        count(DISTINCT [j ->> '$.stop_reason']) FILTER (event = 'message') AS stop_reasons,
        count(DISTINCT [j ->> '$.day']) FILTER (event = 'productivity') AS productivity_report,
        least(count(DISTINCT task_id), 30) AS effort_by_task
    FROM {{period_starts}} LEFT JOIN {{measured_events}} ON event_day >= first_day
    GROUP BY period
)
SELECT period, report, entries FROM (UNPIVOT lengths ON COLUMNS(* EXCLUDE (period)) INTO NAME report VALUE entries)
