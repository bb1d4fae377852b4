SELECT * FROM {all_events} WHERE event_type <> 'message'
