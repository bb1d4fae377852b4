SELECT date_trunc('hour', ts) AS hour_start, zone_id,
    count(DISTINCT message_id) FILTER (date - ts::DATE <= 3) AS messages,
    count(DISTINCT user_id) FILTER (date - ts::DATE <= 3) AS senders,
    count(*) FILTER (date - ts::DATE > 3) AS late_rows
FROM {zoned_events}
WHERE event_type = 'message' AND message_id IS NOT NULL AND ts IS NOT NULL
GROUP BY hour_start, zone_id
