SELECT user_id, visit_no, city AS home_city, active_days, first_day, last_day,
    lag(city) OVER (PARTITION BY user_id ORDER BY visit_no) AS previous_home,
    coalesce(previous_home <> city, false) AS moved
FROM (
    SELECT * FROM {city_visits}
    WHERE active_days > 27
    QUALIFY row_number() OVER (PARTITION BY user_id, visit_no ORDER BY active_days DESC, city) = 1
)
