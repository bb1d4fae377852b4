SELECT user_left, user_right FROM {channel_pairs}
EXCEPT
SELECT user_left, user_right FROM {contacts}
