WITH whole_log AS {whole_log}
SELECT a.*, CASE
    WHEN b.user_id IS NULL THEN 'inserted'
    WHEN a IS DISTINCT FROM b THEN 'updated'
    ELSE 'unchanged'
END AS change
FROM {user_mart over whole_log} a
LEFT JOIN {user_mart} b ON a.user_id = b.user_id
