WITH located AS (
    SELECT *
    FROM (SELECT DISTINCT last_day(date) AS snapshot_date FROM geo_events)
    JOIN {zoned_events} ON date <= snapshot_date
    WHERE event_type = 'message' AND message_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, message_id
        ORDER BY distance_km, zone_id, ts NULLS LAST, user_id NULLS LAST
    ) = 1
),
latest AS (
    SELECT * FROM located
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, user_id ORDER BY ts DESC NULLS LAST, message_id DESC
    ) = 1
),
flagged AS (
    SELECT *, city IS DISTINCT FROM lag(city) OVER (
        PARTITION BY snapshot_date, user_id ORDER BY day NULLS FIRST, city
    ) AS changed
    FROM (SELECT DISTINCT snapshot_date, user_id, ts::DATE AS day, city FROM located)
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (
        PARTITION BY snapshot_date, user_id ORDER BY day NULLS FIRST RANGE UNBOUNDED PRECEDING
    ) AS visit_no
    FROM flagged
),
visits AS (
    SELECT snapshot_date, user_id, visit_no, city, count(*) AS active_days
    FROM numbered
    GROUP BY ALL
),
travels AS (
    SELECT snapshot_date, user_id,
        first(city ORDER BY visit_no DESC, active_days DESC, city)
            FILTER (active_days > 27) AS home_city,
        count(DISTINCT visit_no) AS travel_count,
        list(city ORDER BY visit_no, city) AS travel_array
    FROM visits
    GROUP BY snapshot_date, user_id
)
SELECT snapshot_date, user_id, city AS act_city,
    timezone('Australia/Sydney', timezone('UTC', ts)) AS local_time,
    home_city, travel_count, travel_array
FROM latest JOIN travels USING (snapshot_date, user_id)
