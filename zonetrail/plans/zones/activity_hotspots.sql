WITH RECURSIVE presence AS (
    SELECT DISTINCT floor(lat * 100)::INTEGER AS cell_y,
        (floor(lon * 100)::INTEGER + 18000) % 36000 - 18000 AS cell_x, user_id
    FROM {located_messages}
    WHERE user_id IS NOT NULL
),
dense AS (
    SELECT cell_y, cell_x, count(*) AS senders, row_number() OVER (ORDER BY cell_y, cell_x) AS id
    FROM presence
    GROUP BY cell_y, cell_x
    QUALIFY senders * count(*) OVER () >= 2 * sum(senders) OVER ()
),
touching AS (
    SELECT a.id AS src, b.id AS dst
    FROM dense a JOIN dense b ON b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1
    WHERE abs(a.cell_x - b.cell_x) IN (0, 1, 35999)
),
reach (origin, id) AS (
    SELECT id, id FROM dense
    UNION
    SELECT origin, dst FROM reach JOIN touching ON src = id WHERE origin < dst
),
members AS (
    SELECT * FROM dense JOIN (SELECT id, min(origin) AS hotspot FROM reach GROUP BY id) USING (id)
),
hotspots AS (
    SELECT hotspot, arg_min(cell_y, id) AS hotspot_y, arg_min(cell_x, id) AS hotspot_x,
        count(DISTINCT id) AS hotspot_cells, count(DISTINCT user_id) AS hotspot_senders
    FROM members JOIN presence USING (cell_y, cell_x)
    GROUP BY hotspot
)
SELECT cell_y, cell_x, senders, hotspot_y, hotspot_x, hotspot_cells, hotspot_senders
FROM members JOIN hotspots USING (hotspot)
