WITH edition AS (SELECT id, city, lat, lng FROM {city_file_load} WHERE status = 'ok'),
revised (new_zone_id, new_city, other_lat, other_lon) AS (
    SELECT * FROM edition
    UNION ALL
    SELECT id, city, lat, lng FROM cities WHERE id NOT IN (SELECT id FROM edition)
)
SELECT message_id, zone_id AS old_zone_id, new_zone_id, new_city, {haversine_km} AS distance_km
FROM (SELECT message_id, zone_id, lat, lon FROM {located_messages}), revised
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY distance_km, new_zone_id) = 1
    AND old_zone_id <> new_zone_id
