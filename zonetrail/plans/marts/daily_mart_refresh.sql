SELECT 'user_mart' AS mart, 1 AS step, count(*) AS row_count,
    coalesce(sum(travel_count), 0)::BIGINT AS check_total
FROM {user_mart}
UNION ALL
SELECT 'zone_mart', 2, count(*), coalesce(sum(week_message), 0)::BIGINT FROM {zone_mart}
UNION ALL
SELECT 'friend_mart', 3, count(*), count(zone_id) FROM {friend_suggestions}
