-- An expression: ts on the clock of timezone, null if there is no such zone.
timezone(
    CASE WHEN timezone IN (SELECT name FROM pg_timezone_names()) THEN timezone END,
    timezone('UTC', ts)
)
