WITH steps AS (
    SELECT user_id, ts, message_id, city, home_city, lag(city) OVER timeline AS city_before,
        lead(city) OVER timeline AS city_after, lead(ts) OVER timeline AS ts_after,
        count(*) FILTER (city = home_city) OVER timeline AS home_messages
    FROM {user_timelines} JOIN {user_mart} USING (user_id)
    WINDOW timeline AS (PARTITION BY user_id ORDER BY ts, message_id)
)
SELECT user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY home_messages))::INTEGER AS trip_no,
    min(ts) AS started_ts, max(ts) AS last_seen_ts,
    max(ts_after) FILTER (city_after = home_city) AS returned_ts, count(*) AS messages,
    list(city ORDER BY ts, message_id) FILTER (city <> city_before) AS route
FROM steps
WHERE city <> home_city AND home_messages > 0
GROUP BY user_id, home_messages
