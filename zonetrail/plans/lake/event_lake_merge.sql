WITH numbered AS (
    SELECT date, is_new,
        row_number() OVER (PARTITION BY {event_identity} ORDER BY is_new, date) AS copy_no
    FROM (SELECT *, false AS is_new FROM geo_events UNION ALL SELECT *, true FROM new_geo_events)
)
SELECT date, count(*) FILTER (is_new) AS offered,
    count(*) FILTER (is_new AND copy_no = 1) AS inserted,
    count(*) FILTER (is_new AND copy_no > 1) AS skipped,
    (sum(count(*) FILTER (NOT is_new OR copy_no = 1)) OVER (ORDER BY date))::BIGINT AS stored_rows
FROM numbered
GROUP BY date
QUALIFY offered > 0
