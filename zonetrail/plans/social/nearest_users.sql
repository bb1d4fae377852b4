SELECT user_left AS user_id,
    (row_number() OVER (PARTITION BY user_left ORDER BY distance_km, user_right))::INTEGER AS rank,
    user_right AS neighbour_id, distance_km
FROM {user_distances}
WHERE distance_km <= 30
QUALIFY rank <= 5
