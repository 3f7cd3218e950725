-- The two events with the smallest times.
-- uses: valid_events
SELECT row_number() OVER (ORDER BY event_ms, msg_id)::INTEGER AS place, msg_id, event_ms, user_name, item
FROM valid_events
QUALIFY place <= 2
