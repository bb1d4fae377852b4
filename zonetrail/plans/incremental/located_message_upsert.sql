WITH whole_log AS {whole_log}
SELECT a.message_id, if(b.message_id IS NULL, 'inserted', 'updated') AS change,
    a.user_id, a.ts, a.zone_id, a.distance_km
FROM {located_messages over whole_log} a
LEFT JOIN {located_messages} b ON a.message_id = b.message_id
WHERE (a.user_id, a.ts, a.message_to, a.message_channel_to, a.lat, a.lon)
    IS DISTINCT FROM (b.user_id, b.ts, b.message_to, b.message_channel_to, b.lat, b.lon)
