SELECT * FROM {flat_events} WHERE event_type = 'message' AND user_id <> message_to
