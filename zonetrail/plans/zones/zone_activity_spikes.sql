WITH daily AS (
    SELECT zone_id, ts::DATE AS day, count(*) AS messages FROM {located_messages} GROUP BY ALL
),
judged AS (
    SELECT d.*, sum(b.messages) AS total,
        28 * sum(b.messages * b.messages) - sum(b.messages) * sum(b.messages) AS scatter
    FROM daily d JOIN daily b ON b.zone_id = d.zone_id AND b.day BETWEEN d.day - 28 AND d.day - 1
    WHERE d.day >= (SELECT min(date) + 28 FROM geo_events)
    GROUP BY ALL
)
SELECT zone_id, day, messages, total / 28 AS baseline_mean, sqrt(scatter) / 28 AS baseline_sd,
    (28 * messages - total) / sqrt(scatter) AS z_score
FROM judged
WHERE scatter > 0 AND 28 * messages > total
    AND (28 * messages - total) * (28 * messages - total) > 9 * scatter
