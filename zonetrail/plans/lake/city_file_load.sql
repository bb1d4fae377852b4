WITH fields AS (
    SELECT line_no, [trim(field, ' ') FOR field IN string_split(line, ';')] AS f
    FROM city_lines
    WHERE trim(line, ' ') <> ''
),
checked AS (
    SELECT line_no, f, CASE
        WHEN len(f) <> 5 THEN 'field_count'
        WHEN NOT regexp_full_match(f[1], '[0-9]+') OR len(f[1]) > 18 THEN 'bad_id'
        WHEN f[2] = '' THEN 'no_name'
        WHEN NOT regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?')
            OR NOT regexp_full_match(f[4], '-?[0-9]+(\.[0-9]+)?')
            OR abs(try_cast(f[3] AS DOUBLE)) > 90
            OR abs(try_cast(f[4] AS DOUBLE)) > 180 THEN 'bad_position'
        WHEN f[5] NOT IN (SELECT name FROM pg_timezone_names()) THEN 'bad_timezone'
    END AS fault
    FROM fields
    WHERE f <> ['id', 'city', 'lat', 'lng', 'timezone']
),
sound AS (
    SELECT line_no, try_cast(f[1] AS BIGINT) AS id, f[2] AS city, try_cast(f[3] AS DOUBLE) AS lat,
        try_cast(f[4] AS DOUBLE) AS lng, f[5] AS timezone
    FROM checked
    WHERE fault IS NULL
)
SELECT line_no,
    coalesce(fault, if(line_no < max(line_no) OVER same_id, 'superseded', 'ok')) AS status,
    id, city, lat, lng, timezone
FROM checked LEFT JOIN sound USING (line_no)
WINDOW same_id AS (PARTITION BY id)
