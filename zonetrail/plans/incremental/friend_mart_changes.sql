WITH whole_log AS {whole_log}
SELECT user_left, user_right,
    CASE
        WHEN b.distance_km IS NULL THEN 'added'
        WHEN a.distance_km IS NULL THEN 'withdrawn'
        WHEN a.zone_id IS DISTINCT FROM b.zone_id THEN 'rezoned'
    END AS change,
    b.zone_id AS old_zone_id, a.zone_id AS new_zone_id
FROM {friend_suggestions over whole_log} a
FULL JOIN {friend_suggestions} b USING (user_left, user_right)
WHERE change IS NOT NULL
