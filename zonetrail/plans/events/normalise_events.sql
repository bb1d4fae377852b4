SELECT * EXCLUDE (message_ts) FROM {flat_events}
