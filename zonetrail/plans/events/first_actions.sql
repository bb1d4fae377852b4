SELECT user_id, event_type, ts, zone_id, event_type = 'message' AS is_new_user,
    count(*) OVER (PARTITION BY user_id) AS actions
FROM {numbered_actions}
WHERE user_id IS NOT NULL
QUALIFY action_no = 1
