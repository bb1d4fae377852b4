WITH RECURSIVE mutual AS (SELECT * FROM {mutual_contacts}),
voters AS (SELECT * FROM (SELECT * FROM mutual UNION SELECT user_left, user_left FROM mutual)),
labels (step, user_id, label) AS (
    SELECT DISTINCT 0, user_left, user_left FROM mutual
    UNION ALL
    SELECT step + 1, user_right, label
    FROM labels JOIN voters ON user_left = user_id
    WHERE step < 10
    GROUP BY step, user_right, label
    QUALIFY row_number() OVER (PARTITION BY user_right ORDER BY count(*) DESC, label) = 1
)
SELECT user_id, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size
FROM labels
WHERE step = 10
