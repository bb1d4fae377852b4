-- An expression: the distance from (lat, lon) to (other_lat, other_lon), null if either is unknown.
CASE WHEN lat + other_lat IS NOT NULL THEN 2 * 6371 * asin(sqrt(least(1,
    pow(sin(radians(other_lat - lat) / 2), 2)
    + cos(radians(lat)) * cos(radians(other_lat)) * pow(sin(radians(other_lon - lon) / 2), 2)
))) END
