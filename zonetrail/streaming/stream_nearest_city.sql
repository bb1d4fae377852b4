SELECT event_type, message_id, user_id, ts, zone_id, distance_km, {city_clock} AS local_time
FROM {zoned_events}
