SELECT message_id, user_id, ts, previous_message_id, hop_km AS distance_km, gap_seconds
FROM {message_hops}
WHERE hop_km > 30 AND hop_km > gap_seconds * 1000 / 3600
