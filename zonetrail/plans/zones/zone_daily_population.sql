WITH calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day
    FROM geo_events
),
whereabouts AS (
    SELECT day, zone_id, ts::DATE = day AS seen
    FROM calendar JOIN {user_timelines} ON ts::DATE <= day
    QUALIFY row_number() OVER (PARTITION BY day, user_id ORDER BY ts DESC, message_id DESC) = 1
)
SELECT day, zone_id, count(*) AS users, count(*) FILTER (seen) AS seen_users
FROM whereabouts
GROUP BY ALL
