-- The friend mart without its processing times, which differ from run to run.
SELECT user_left, user_right, zone_id, distance_km
FROM {never_messaged} JOIN {user_distances} USING (user_left, user_right)
WHERE distance_km <= 30
