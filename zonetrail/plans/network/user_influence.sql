WITH RECURSIVE edges AS (SELECT DISTINCT user_id AS src, message_to AS dst FROM {direct_messages}),
users AS (
    SELECT user_id, count(*) FILTER (NOT outgoing) AS in_degree,
        count(*) FILTER (outgoing) AS out_degree, count(*) OVER () AS n
    FROM (SELECT src AS user_id, true AS outgoing FROM edges UNION ALL SELECT dst, false FROM edges)
    GROUP BY user_id
),
ranks (step, user_id, score, in_degree, out_degree, n) AS (
    SELECT 0, user_id, 1 / n, in_degree, out_degree, n FROM users
    UNION ALL
    SELECT step + 1, user_id,
        0.15 / n + 0.85 * (coalesce(gifts, 0) + sum(if(out_degree = 0, score, 0)) OVER () / n),
        in_degree, out_degree, n
    FROM ranks LEFT JOIN (
        SELECT dst, sum(score / out_degree) AS gifts
        FROM ranks JOIN edges ON src = user_id
        GROUP BY dst
    ) ON dst = user_id
    WHERE step < 20
)
SELECT user_id, score, in_degree, out_degree FROM ranks WHERE step = 20
