WITH located AS {located_messages},
close_calls AS (
    SELECT DISTINCT message_id, true AS is_close_call
    FROM located JOIN (SELECT id, lat AS other_lat, lng AS other_lon FROM cities) ON id <> zone_id
    WHERE {haversine_km} - distance_km < 1
)
SELECT c.id AS zone_id, c.city, count(message_id) AS messages, avg(distance_km) AS mean_km,
    max(distance_km) AS max_km, count(*) FILTER (distance_km > 30) AS remote_messages,
    count(is_close_call) AS border_messages
FROM cities c LEFT JOIN located ON c.id = located.zone_id LEFT JOIN close_calls USING (message_id)
GROUP BY c.id, c.city
