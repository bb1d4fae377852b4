WITH days AS (
    SELECT DISTINCT user_id, ts::DATE AS day, city FROM {located_messages} WHERE user_id IS NOT NULL
),
flagged AS (
    SELECT *, city IS DISTINCT FROM
        lag(city) OVER (PARTITION BY user_id ORDER BY day NULLS FIRST, city) AS changed
    FROM days
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (
        PARTITION BY user_id ORDER BY day NULLS FIRST RANGE UNBOUNDED PRECEDING
    ) AS visit_no
    FROM flagged
)
SELECT user_id, visit_no, city, count(*) AS active_days, min(day) AS first_day, max(day) AS last_day
FROM numbered
GROUP BY ALL
