SELECT user_id, zone_id FROM {latest_messages}
