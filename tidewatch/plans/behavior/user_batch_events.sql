-- All events of a user within each three seconds.
-- uses: valid_events
SELECT to_timestamp(epoch_us(arrived_at) // 3_000_000 * 3) AS batch_start, user_name,
    list({'item': item, 'event_ms': event_ms} ORDER BY item, event_ms) AS batch_events, count(*) AS event_count
FROM valid_events
GROUP BY ALL
