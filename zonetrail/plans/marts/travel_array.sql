SELECT user_id, travel_array FROM {user_mart}
