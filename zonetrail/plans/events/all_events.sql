SELECT user_id, event_type, zone_id, ts FROM {numbered_actions}
