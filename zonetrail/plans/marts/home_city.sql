SELECT user_id, home_city FROM {user_mart} WHERE home_city IS NOT NULL
