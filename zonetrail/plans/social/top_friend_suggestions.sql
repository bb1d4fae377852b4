SELECT user_left,
    (row_number() OVER (
        PARTITION BY user_left ORDER BY shared_channels DESC, distance_km, user_right
    ))::INTEGER AS rank,
    user_right, shared_channels, distance_km
FROM {friend_suggestions} JOIN {channel_pairs} USING (user_left, user_right)
QUALIFY rank <= 10
