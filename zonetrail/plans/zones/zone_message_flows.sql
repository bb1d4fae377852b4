SELECT date_trunc('month', m.ts)::DATE AS month, m.zone_id AS from_zone_id,
    recipient.zone_id AS to_zone_id, count(*) AS messages,
    count(DISTINCT (m.user_id, m.message_to)) AS user_pairs
FROM {user_timelines} m LEFT JOIN {latest_messages} recipient ON m.message_to = recipient.user_id
WHERE m.user_id <> m.message_to
GROUP BY ALL
