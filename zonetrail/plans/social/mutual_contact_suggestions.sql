WITH mutual AS {mutual_contacts}
SELECT user_left, user_right, common_contacts, distance_km
FROM (
    SELECT a.user_left, b.user_right, count(*) AS common_contacts
    FROM mutual a JOIN mutual b ON a.user_right = b.user_left
    GROUP BY ALL
)
JOIN {user_distances} USING (user_left, user_right)
ANTI JOIN {contacts} USING (user_left, user_right)
WHERE distance_km <= 30
