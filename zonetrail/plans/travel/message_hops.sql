-- Every timed message with the way from its sender's previous one.
SELECT *, {haversine_km} AS hop_km, date_diff('microsecond', previous_ts, ts) / 1e6 AS gap_seconds
FROM (
    SELECT user_id, ts, message_id, zone_id, m.lat AS other_lat, m.lon AS other_lon,
        lag(m.lat) OVER timeline AS lat, lag(m.lon) OVER timeline AS lon,
        lag(ts) OVER timeline AS previous_ts, lag(zone_id) OVER timeline AS previous_zone_id,
        lag(message_id) OVER timeline AS previous_message_id
    FROM {user_timelines} m
    WINDOW timeline AS (PARTITION BY user_id ORDER BY ts, message_id)
)
