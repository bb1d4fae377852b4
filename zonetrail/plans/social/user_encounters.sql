WITH sent AS (SELECT user_id, ts, lat, lon FROM {user_timelines}),
met AS (
    SELECT user_left, user_right, count(*) AS encounters,
        count(DISTINCT least(ts, other_ts)::DATE) AS encounter_days,
        min(least(ts, other_ts)) AS first_ts
    FROM sent a (user_left, ts, lat, lon)
    JOIN sent b (user_right, other_ts, other_lat, other_lon)
        ON other_ts BETWEEN ts - INTERVAL 600 SECOND AND ts + INTERVAL 600 SECOND
    WHERE user_left < user_right AND {haversine_km} <= 0.1
    GROUP BY ALL
)
SELECT met.*, known.user_left IS NOT NULL AS are_contacts
FROM met LEFT JOIN {contacts} known
    ON met.user_left = known.user_left AND met.user_right = known.user_right
