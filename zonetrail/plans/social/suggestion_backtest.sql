WITH history AS (SELECT * FROM geo_events WHERE date < DATE '2025-04-01'),
future AS (SELECT * FROM geo_events WHERE date >= DATE '2025-04-01')
SELECT
    CASE
        WHEN distance_km <= 1 THEN 'within_1_km'
        WHEN distance_km <= 30 THEN 'within_30_km'
        WHEN distance_km > 30 THEN 'farther'
        ELSE 'unknown'
    END AS band,
    count(*) AS pairs, count(wrote) AS converted, count(wrote) / count(*) AS conversion_rate
FROM {never_messaged over history}
LEFT JOIN {user_distances over history} USING (user_left, user_right)
LEFT JOIN (SELECT *, true AS wrote FROM {contacts over future}) USING (user_left, user_right)
WHERE user_left < user_right
GROUP BY band
