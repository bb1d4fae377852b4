-- An expression: everything in which two rows of one event agree.
row(
    event_type, lat, lon, event.message_id, event.message_from, event.message_to,
    event.message_channel_to, event.message_ts, event.datetime, event.reaction_from,
    event."user", event.subscription_channel, event.message
)
