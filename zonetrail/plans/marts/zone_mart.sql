WITH actions AS (
    SELECT date_trunc('month', ts)::TIMESTAMP AS month, date_trunc('week', ts)::TIMESTAMP AS week,
        zone_id, event_type,
        user_id IS NOT NULL AND action_no = 1 AND event_type = 'message' AS is_new_user
    FROM {numbered_actions}
)
SELECT DISTINCT month, week, zone_id,
    count(*) FILTER (event_type = 'message') OVER weekly AS week_message,
    count(*) FILTER (event_type = 'reaction') OVER weekly AS week_reaction,
    count(*) FILTER (event_type = 'subscription') OVER weekly AS week_subscription,
    count(*) FILTER (is_new_user) OVER weekly AS week_user,
    count(*) FILTER (event_type = 'message') OVER monthly AS month_message,
    count(*) FILTER (event_type = 'reaction') OVER monthly AS month_reaction,
    count(*) FILTER (event_type = 'subscription') OVER monthly AS month_subscription,
    count(*) FILTER (is_new_user) OVER monthly AS month_user
FROM actions
WINDOW weekly AS (PARTITION BY week, zone_id), monthly AS (PARTITION BY month, zone_id)
