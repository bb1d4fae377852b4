WITH RECURSIVE mutual AS (SELECT * FROM {mutual_contacts}),
known AS (SELECT user_id, zone_id FROM {latest_messages}),
zoned (user_id, zone_id, round_no, votes) USING KEY (user_id) AS (
    SELECT user_id, zone_id, 0, 0::BIGINT FROM known
    UNION ALL
    SELECT user_right, zone_id, max(max(round_no)) OVER () + 1, count(*)
    FROM recurring.zoned JOIN mutual ON user_left = user_id
    WHERE user_right NOT IN (SELECT user_id FROM recurring.zoned)
    GROUP BY user_right, zone_id
    QUALIFY row_number() OVER (PARTITION BY user_right ORDER BY count(*) DESC, zone_id) = 1
)
SELECT *
FROM (SELECT user_left AS user_id FROM mutual EXCEPT SELECT user_id FROM known)
LEFT JOIN zoned USING (user_id)
