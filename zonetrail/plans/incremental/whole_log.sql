SELECT * FROM geo_events UNION ALL SELECT * FROM new_geo_events
