WITH daily AS (
    SELECT user_name, event_day, sum(tokens)::BIGINT AS tokens FROM {{measured_events}} WHERE event = 'message' GROUP BY ALL
), compared AS (
    SELECT user_name, d.event_day, d.tokens, count(*)::INT AS history_days,
        list_sort(list(h.tokens))[(count(*) - 1) // 2 + 1] AS usual_tokens
    FROM daily d JOIN daily h USING (user_name)
    WHERE h.event_day BETWEEN d.event_day - 28 AND d.event_day - 1
    GROUP BY ALL
)
SELECT *, tokens / usual_tokens AS ratio FROM compared WHERE history_days >= 3 AND usual_tokens > 0 AND tokens > 3 * usual_tokens
