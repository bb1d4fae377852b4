SELECT zone_id, isodow(clock)::INTEGER AS local_weekday, hour(clock)::INTEGER AS local_hour,
    count(*) AS messages, count(DISTINCT user_id) AS senders,
    count(*) / sum(count(*)) OVER (PARTITION BY zone_id) AS share
FROM (SELECT zone_id, user_id, {city_clock} AS clock FROM {located_messages})
WHERE clock IS NOT NULL
GROUP BY zone_id, local_weekday, local_hour
