WITH members AS {subscriptions}
SELECT a.user_id AS user_left, b.user_id AS user_right, count(*) AS shared_channels
FROM members a JOIN members b ON a.channel_id = b.channel_id AND a.user_id <> b.user_id
GROUP BY ALL
