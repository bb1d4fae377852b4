SELECT date, event_type, user_id, ts, message_id, [name FOR name IN [
    if(event_type IN ('message', 'reaction', 'subscription'), NULL, 'unknown_type'),
    if(user_id IS NULL, 'no_actor', NULL),
    if(ts IS NULL, 'no_time', NULL),
    if(event_type = 'message' AND message_id IS NULL, 'no_message_id', NULL),
    if(event_type = 'message' AND lat IS NULL, 'bad_position', NULL),
    if(CASE event_type
        WHEN 'message' THEN message_to IS NULL AND message_channel_to IS NULL
        WHEN 'reaction' THEN message_id IS NULL
        WHEN 'subscription' THEN subscription_channel IS NULL
    END, 'no_target', NULL)
] IF name IS NOT NULL] AS faults
FROM {flat_events}
WHERE len(faults) > 0
