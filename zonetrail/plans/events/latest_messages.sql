SELECT *
FROM {located_messages}
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, message_id DESC) = 1
