WITH members AS (SELECT *, count(*) OVER (PARTITION BY channel_id) AS users FROM {subscriptions})
SELECT a.channel_id AS channel_left, b.channel_id AS channel_right, count(*) AS shared_users,
    a.users AS left_users, b.users AS right_users,
    count(*) / (a.users + b.users - count(*)) AS jaccard
FROM members a JOIN members b ON a.user_id = b.user_id AND a.channel_id < b.channel_id
GROUP BY a.channel_id, b.channel_id, a.users, b.users
