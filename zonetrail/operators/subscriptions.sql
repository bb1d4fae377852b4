SELECT DISTINCT user_id, subscription_channel AS channel_id
FROM {flat_events}
WHERE event_type = 'subscription' AND user_id IS NOT NULL AND subscription_channel IS NOT NULL
