WITH whole_log AS {whole_log}
SELECT coalesce(a.month, b.month) AS month, coalesce(a.week, b.week) AS week,
    coalesce(a.zone_id, b.zone_id) AS zone_id,
    CASE
        WHEN b.week_message IS NULL THEN 'inserted'
        WHEN a.week_message IS NULL THEN 'deleted'
        ELSE 'updated'
    END AS change,
    a.* EXCLUDE (month, week, zone_id)
FROM {zone_mart over whole_log} a
FULL JOIN {zone_mart} b ON a.month IS NOT DISTINCT FROM b.month
    AND a.week IS NOT DISTINCT FROM b.week AND a.zone_id IS NOT DISTINCT FROM b.zone_id
WHERE a IS DISTINCT FROM b
