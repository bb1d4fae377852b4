SELECT *, lag(zone_id) OVER timeline AS previous_zone_id, lag(ts) OVER timeline AS previous_ts
FROM (
    SELECT DISTINCT user_id, ts, message_id, zone_id
    FROM {zoned_events}
    WHERE event_type = 'message'
        AND message_id IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL
)
WINDOW timeline AS (PARTITION BY user_id ORDER BY ts, message_id, zone_id)
QUALIFY zone_id IS DISTINCT FROM previous_zone_id
