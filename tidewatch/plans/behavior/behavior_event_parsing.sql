-- Every behaviour line as a typed event, or with its reason.
-- uses: parsed_events
SELECT msg_id, if(reason IS NULL, event_ms, NULL) AS event_ms, if(reason IS NULL, user_name, NULL) AS user_name,
    if(reason IS NULL, item, NULL) AS item, reason
FROM parsed_events
