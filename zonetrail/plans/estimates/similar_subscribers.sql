WITH sizes AS (SELECT user_id, count(*) AS channels FROM {subscriptions} GROUP BY user_id)
SELECT user_left, user_right, shared_channels,
    shared_channels / (a.channels + b.channels - shared_channels) AS jaccard
FROM {channel_pairs} JOIN sizes a ON a.user_id = user_left JOIN sizes b ON b.user_id = user_right
WHERE user_left < user_right AND shared_channels >= 2 AND jaccard >= 0.5
