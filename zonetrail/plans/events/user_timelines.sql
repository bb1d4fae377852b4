SELECT * FROM {located_messages} WHERE user_id IS NOT NULL AND ts IS NOT NULL
