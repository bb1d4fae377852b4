-- The events that the zone mart counts, each with its place among its actor's events.
SELECT *, row_number() OVER (
    PARTITION BY user_id ORDER BY ts NULLS FIRST, event_type <> 'message', message_id, event_type
) AS action_no
FROM (
    SELECT user_id, 'message' AS event_type, zone_id, ts, message_id FROM {located_messages}
    UNION ALL
    SELECT e.user_id, e.event_type, latest.zone_id, e.ts, NULL
    FROM {flat_events} e LEFT JOIN {latest_messages} latest USING (user_id)
    WHERE e.event_type <> 'message'
)
