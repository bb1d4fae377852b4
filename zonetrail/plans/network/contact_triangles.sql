WITH edges (src, dst) AS {contacts},
closed AS (
    SELECT a.src, count(*) AS triangles
    FROM edges a
    JOIN edges b ON a.src = b.src AND a.dst < b.dst
    JOIN edges c ON c.src = a.dst AND c.dst = b.dst
    GROUP BY a.src
)
SELECT src AS user_id, contacts, coalesce(closed.triangles, 0) AS triangles,
    coalesce(closed.triangles, 0) / nullif(contacts * (contacts - 1) / 2, 0) AS clustering
FROM (SELECT src, count(*) AS contacts FROM edges GROUP BY src) LEFT JOIN closed USING (src)
