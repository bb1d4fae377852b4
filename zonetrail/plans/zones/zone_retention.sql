WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY zone_id, cohort_week) AS cohort_users
    FROM (
        SELECT user_id, zone_id, date_trunc('week', ts)::DATE AS cohort_week
        FROM {user_timelines}
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, message_id) = 1
    )
)
SELECT zone_id, cohort_week, ((ts::DATE - cohort_week) // 7)::INTEGER AS weeks_since, cohort_users,
    count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / cohort_users AS retention
FROM cohorts JOIN {flat_events} USING (user_id)
WHERE ts::DATE >= cohort_week
GROUP BY zone_id, cohort_week, weeks_since, cohort_users
