-- The distance between the last positions of any two users, in both orders.
WITH positions AS {last_position}
SELECT a.user_id AS user_left, b.user_id AS user_right, {haversine_km} AS distance_km,
    CASE WHEN a.zone_id = b.zone_id THEN a.zone_id END AS zone_id
FROM positions a (user_id, lat, lon)
JOIN positions b (user_id, other_lat, other_lon) ON a.user_id <> b.user_id
