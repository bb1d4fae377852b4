WITH flagged AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS opens
    FROM {flat_events}
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
    count(DISTINCT message_id) FILTER (event_type = 'message') AS messages
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS session_no
    FROM flagged
)
GROUP BY user_id, session_no
