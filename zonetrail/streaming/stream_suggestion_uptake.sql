SELECT user_left, user_right, ['open', 'one_way', 'mutual'][count(DISTINCT user_id) + 1] AS status,
    min(ts) AS first_message_ts
FROM {friend_suggestions}
LEFT JOIN {direct_messages over new_geo_events}
    ON user_left = least(user_id, message_to) AND user_right = greatest(user_id, message_to)
WHERE user_left < user_right
GROUP BY user_left, user_right
