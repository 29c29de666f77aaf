WITH activity AS (
    SELECT source, user_name, date_trunc('week', ts)::DATE AS week_start,
        date_trunc('week', min(ts) OVER (PARTITION BY source, user_name))::DATE AS cohort_week
    FROM usage_events
    WHERE event <> 'productivity'
), cohorts AS (SELECT source, cohort_week, count(DISTINCT user_name) AS cohort_users FROM activity GROUP BY ALL)
SELECT source, cohort_week, ((week_start - cohort_week) // 7)::INT AS weeks_since, cohort_users,
    count(DISTINCT user_name) AS active_users, active_users / cohort_users AS retention
FROM activity JOIN cohorts USING (source, cohort_week)
GROUP BY source, cohort_week, week_start, cohort_users
