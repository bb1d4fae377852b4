WITH events AS {flat_events},
posts AS (
    SELECT message_id, ts AS posted, lat AS other_lat, lon AS other_lon
    FROM events
    WHERE event_type = 'message' AND message_channel_to IS NOT NULL
)
SELECT message_id, count(DISTINCT user_id) AS reactors,
    count(DISTINCT user_id) FILTER ({haversine_km} <= 30) AS nearby_reactors,
    min(ts) AS first_reaction_ts
FROM events JOIN posts USING (message_id)
WHERE event_type = 'reaction' AND user_id IS NOT NULL
    AND ts BETWEEN posted AND posted + INTERVAL 24 HOUR
GROUP BY message_id
