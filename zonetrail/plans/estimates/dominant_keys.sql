WITH events AS {flat_events}
SELECT kind, key_id, count(*) AS row_estimate,
    (sum(count(*)) OVER (PARTITION BY kind))::BIGINT AS total_rows
FROM (
    SELECT 'actor' AS kind, user_id AS key_id FROM events
    UNION ALL
    SELECT 'post_channel', message_channel_to FROM events WHERE event_type = 'message'
    UNION ALL
    SELECT 'subscribed_channel', subscription_channel FROM events WHERE event_type = 'subscription'
)
WHERE key_id IS NOT NULL
GROUP BY kind, key_id
QUALIFY row_estimate * 500 >= total_rows
