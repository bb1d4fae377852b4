WITH travels AS (
    SELECT user_id,
        first(city ORDER BY visit_no DESC, active_days DESC, city)
            FILTER (active_days > 27) AS home_city,
        count(DISTINCT visit_no) AS travel_count,
        list(city ORDER BY visit_no, city) AS travel_array
    FROM {city_visits}
    GROUP BY user_id
)
SELECT user_id, city AS act_city, timezone('Australia/Sydney', timezone('UTC', ts)) AS local_time,
    home_city, travel_count, travel_array
FROM {latest_messages} JOIN travels USING (user_id)
