SELECT * EXCLUDE (date, event_type, subscription_channel)
FROM {zoned_events}
WHERE event_type = 'message' AND message_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY message_id
    ORDER BY distance_km, zone_id, ts NULLS LAST, user_id NULLS LAST, message_to NULLS LAST,
        message_channel_to NULLS LAST, lat, lon, message_ts NULLS LAST
) = 1
