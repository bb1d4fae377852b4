-- Every row with a valid position, measured against every city.
WITH events AS (SELECT * FROM {flat_events} WHERE lat IS NOT NULL),
measured AS (
    SELECT lat, lon, id AS zone_id, {haversine_km} AS distance_km
    FROM (SELECT DISTINCT lat, lon FROM events),
        (SELECT id, lat AS other_lat, lng AS other_lon FROM cities)
),
nearest AS (
    SELECT lat, lon, min(zone_id) AS zone_id, distance_km
    FROM measured
    JOIN (SELECT lat, lon, min(distance_km) AS distance_km FROM measured GROUP BY lat, lon)
        USING (lat, lon, distance_km)
    GROUP BY lat, lon, distance_km
)
SELECT *
FROM events
JOIN nearest USING (lat, lon)
JOIN (SELECT id AS zone_id, city, timezone FROM cities) USING (zone_id)
