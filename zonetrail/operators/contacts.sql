-- Both orders of every pair.
SELECT user_id AS user_left, message_to AS user_right FROM {direct_messages}
UNION
SELECT message_to, user_id FROM {direct_messages}
