SELECT user_left, user_right, distance_km, zone_id
FROM {user_distances}
WHERE user_left < user_right AND distance_km <= 1
