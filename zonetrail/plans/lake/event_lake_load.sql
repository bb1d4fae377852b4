SELECT date,
    CASE WHEN event_type IN ('message', 'reaction', 'subscription') THEN event_type ELSE 'other' END
        AS kind,
    count(*) AS row_count, count(DISTINCT {actor}) AS actors,
    min({event_time}) AS first_ts, max({event_time}) AS last_ts,
    coalesce(sum(strlen(event.message)), 0)::BIGINT AS body_bytes
FROM geo_events
GROUP BY ALL
