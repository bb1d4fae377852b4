SELECT {event_time}::DATE AS day, event_type, count(DISTINCT {event_identity}) AS events,
    count(DISTINCT {actor}) AS actors
FROM geo_events
GROUP BY day, event_type
