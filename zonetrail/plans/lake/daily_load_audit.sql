SELECT date, count(*) AS row_count, count(*) FILTER (copy_no > 1) AS repeated_rows,
    count(*) FILTER (delay > 0) AS late_rows, count(*) FILTER (delay < 0) AS early_rows,
    count(*) FILTER (delay IS NULL) AS untimed_rows, max(delay)::INTEGER AS max_delay_days
FROM (
    SELECT date, date - {event_time}::DATE AS delay,
        row_number() OVER (PARTITION BY {event_identity} ORDER BY date) AS copy_no
    FROM geo_events
)
GROUP BY date
