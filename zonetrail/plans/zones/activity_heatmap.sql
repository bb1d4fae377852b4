WITH placed AS (
    SELECT cells_per_degree, floor(lat * cells_per_degree)::INTEGER AS cell_y,
        floor(lon * cells_per_degree)::INTEGER AS cell_x, user_id, zone_id,
        count(*) OVER (PARTITION BY cells_per_degree, cell_y, cell_x, zone_id) AS in_zone
    FROM {located_messages}, (VALUES (1), (10), (100)) levels (cells_per_degree)
)
SELECT cells_per_degree, cell_y, cell_x, count(*) AS messages, count(DISTINCT user_id) AS senders,
    first(zone_id ORDER BY in_zone DESC, zone_id) AS main_zone_id
FROM placed
GROUP BY ALL
