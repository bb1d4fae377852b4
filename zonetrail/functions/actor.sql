-- An expression: the user who acted in a row of the log.
CASE event_type
    WHEN 'reaction' THEN event.reaction_from
    WHEN 'subscription' THEN event."user"
    ELSE event.message_from
END
