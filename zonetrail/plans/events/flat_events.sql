-- Every log row with its actor, its time and its position if that is usable.
SELECT
    date,
    event_type,
    {actor} AS user_id,
    {event_time} AS ts,
    event.message_id AS message_id,
    event.message_to AS message_to,
    event.message_channel_to AS message_channel_to,
    event.subscription_channel AS subscription_channel,
    CASE WHEN g.lat BETWEEN -90 AND 90 AND g.lon BETWEEN -180 AND 180 THEN g.lat END AS lat,
    CASE WHEN g.lat BETWEEN -90 AND 90 AND g.lon BETWEEN -180 AND 180 THEN g.lon END AS lon,
    event.message_ts AS message_ts
FROM geo_events g
