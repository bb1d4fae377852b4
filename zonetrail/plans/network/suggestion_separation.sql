WITH RECURSIVE mutual (src, dst) AS (SELECT * FROM {mutual_contacts}),
chains (user_left, user_right, hops) AS (
    SELECT src, dst, 1 FROM mutual
    UNION
    SELECT user_left, dst, hops + 1 FROM chains JOIN mutual ON src = user_right WHERE hops < 4
)
SELECT user_left, user_right, min(hops) AS hops
FROM {friend_suggestions} LEFT JOIN chains USING (user_left, user_right)
WHERE user_left < user_right
GROUP BY ALL
