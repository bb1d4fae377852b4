SELECT date_trunc('month', ts)::DATE AS month, previous_zone_id AS from_zone_id,
    zone_id AS to_zone_id, count(*) AS moves, count(DISTINCT user_id) AS travellers,
    median(gap_seconds / 3600) AS median_gap_hours
FROM {message_hops}
WHERE previous_zone_id <> zone_id
GROUP BY ALL
