SELECT ts::DATE AS event_day, count(*) AS events FROM usage_events WHERE user_name = 'build-bot' GROUP BY ALL
