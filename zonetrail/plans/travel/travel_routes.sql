WITH routes AS (
    SELECT user_id, zone_id AS first_zone_id, lead(zone_id) OVER stops AS second_zone_id,
        lead(zone_id, 2) OVER stops AS third_zone_id
    FROM {message_hops}
    WHERE zone_id IS DISTINCT FROM previous_zone_id
    WINDOW stops AS (PARTITION BY user_id ORDER BY ts, message_id)
)
SELECT first_zone_id, second_zone_id, third_zone_id, count(*) AS occurrences,
    count(DISTINCT user_id) AS travellers,
    count(*) / sum(count(*)) OVER (PARTITION BY first_zone_id, second_zone_id) AS onward_share
FROM routes
WHERE third_zone_id IS NOT NULL
GROUP BY first_zone_id, second_zone_id, third_zone_id
