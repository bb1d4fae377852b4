SELECT user_id, message_id, lat AS act_lat, lon AS act_lng, zone_id, message_ts AS act_ts
FROM {zoned_events}
WHERE event_type = 'message'
    AND message_id IS NOT NULL AND user_id IS NOT NULL AND message_to IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY message_ts DESC NULLS LAST, message_id DESC, distance_km, lat, lon
) = 1
