SELECT date, event_type, user_id, ts, message_id
FROM {flat_events}
WHERE ('0x' || left(md5(user_id::VARCHAR), 8))::BIGINT % 1000 < 100
