WITH fake AS (
    SELECT user_id FROM account_reviews
    WHERE user_id IS NOT NULL AND verdict IN ('fake', 'genuine')
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY date DESC, review_id DESC) = 1
        AND verdict = 'fake'
), acted AS (
    SELECT date, {actor} AS actor FROM (FROM geo_events UNION ALL FROM watched_events)
)
SELECT date, count(user_id) AS deleted_rows, count(DISTINCT user_id) AS purged_users,
    count(*) FILTER (user_id IS NULL) AS kept_rows,
    count(DISTINCT actor) FILTER (user_id IS NULL) AS kept_users
FROM acted LEFT JOIN fake ON actor = user_id
GROUP BY date
