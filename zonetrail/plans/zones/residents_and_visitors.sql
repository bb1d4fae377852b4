SELECT date_trunc('month', ts)::DATE AS month, zone_id,
    count(DISTINCT user_id) FILTER (home_city = city) AS residents,
    count(DISTINCT user_id) FILTER (home_city <> city) AS visitors,
    count(DISTINCT user_id) FILTER (home_city IS NULL) AS unknown_home,
    count(DISTINCT (user_id, ts::DATE)) FILTER (home_city <> city) AS visitor_days
FROM {user_timelines} JOIN {user_mart} USING (user_id)
GROUP BY ALL
