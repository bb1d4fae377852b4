SELECT message_id, user_id, ts, message_to, message_channel_to, lat, lon, zone_id, city, distance_km
FROM {located_messages}
