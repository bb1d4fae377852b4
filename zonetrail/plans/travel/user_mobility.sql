SELECT user_id, count(*) AS messages, count(DISTINCT zone_id) AS zones,
    coalesce(sum(hop_km), 0) AS path_km, coalesce(max(hop_km), 0) AS longest_hop_km,
    first(zone_id ORDER BY in_zone DESC, zone_id) AS main_zone_id, entropy(zone_id) AS zone_entropy
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, zone_id) AS in_zone FROM {message_hops})
GROUP BY user_id
