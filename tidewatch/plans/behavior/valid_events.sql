-- The well-formed events.
-- uses: parsed_events
SELECT * EXCLUDE (reason) FROM parsed_events WHERE reason IS NULL
