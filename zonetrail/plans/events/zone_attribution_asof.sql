WITH seen AS (
    SELECT *, lead(ts, 1, 'infinity') OVER (PARTITION BY user_id ORDER BY ts, message_id) AS until
    FROM {user_timelines}
)
SELECT e.user_id, e.event_type, e.ts, seen.zone_id, seen.message_id,
    latest.zone_id AS latest_zone_id
FROM {flat_events} e
LEFT JOIN seen ON e.user_id = seen.user_id AND e.ts >= seen.ts AND e.ts < seen.until
LEFT JOIN {latest_messages} latest ON e.user_id = latest.user_id
WHERE e.event_type IN ('reaction', 'subscription') AND e.user_id IS NOT NULL AND e.ts IS NOT NULL
