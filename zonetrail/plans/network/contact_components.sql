WITH RECURSIVE mutual AS (SELECT * FROM {mutual_contacts}),
reach (origin, user_id) AS (
    SELECT user_left, user_left FROM mutual
    UNION
    SELECT origin, user_right
    FROM reach JOIN mutual ON user_left = user_id
    WHERE origin < user_right
)
SELECT user_id, min(origin) AS component_id,
    count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reach
GROUP BY user_id
