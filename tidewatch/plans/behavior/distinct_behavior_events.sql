-- Each event once, with its copies.
-- uses: valid_events
SELECT user_name, item, event_ms, count(*) AS copies, min(arrived_at) AS first_arrived_at FROM valid_events GROUP BY ALL
