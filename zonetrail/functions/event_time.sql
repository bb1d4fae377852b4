-- An expression: the time of a row of the log.
CASE
    WHEN event_type IN ('reaction', 'subscription') THEN event.datetime
    WHEN event_type = 'message' AND event.message_channel_to IS NOT NULL THEN event.datetime
    ELSE event.message_ts
END
