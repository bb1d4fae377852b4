SELECT user_id, travel_count FROM {user_mart}
