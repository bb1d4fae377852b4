SELECT zone_id,
    (row_number() OVER (PARTITION BY zone_id ORDER BY count(*) DESC, channel_id))::INTEGER AS rank,
    channel_id, count(*) AS subscribers, count(*) / everywhere AS local_share
FROM (SELECT *, count(*) OVER (PARTITION BY channel_id) AS everywhere FROM {subscriptions})
JOIN {latest_messages} USING (user_id)
GROUP BY zone_id, channel_id, everywhere
QUALIFY rank <= 5
