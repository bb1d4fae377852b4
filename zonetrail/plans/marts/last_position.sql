SELECT user_id, lat AS act_lat, lon AS act_lng, zone_id, message_ts AS act_ts
FROM {located_messages}
WHERE user_id IS NOT NULL AND message_to IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY message_ts DESC NULLS LAST, message_id DESC
) = 1
