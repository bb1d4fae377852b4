WITH edges AS (
    SELECT user_id AS message_from, message_to, count(DISTINCT message_id) AS messages,
        min(ts) AS first_ts, max(ts) AS last_ts
    FROM {direct_messages}
    GROUP BY ALL
)
SELECT there.*, back.message_from IS NOT NULL AS mutual
FROM edges there LEFT JOIN edges back
    ON there.message_from = back.message_to AND there.message_to = back.message_from
