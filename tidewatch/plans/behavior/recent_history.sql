-- Per user and item, the newest 25 events of the last 72 hours.
-- uses: valid_events
SELECT user_name, item, row_number() OVER (PARTITION BY user_name, item ORDER BY event_ms DESC)::INTEGER AS recency,
    event_ms
FROM valid_events
WHERE event_ms::HUGEINT * 1000 >= (SELECT epoch_us(max(arrived_at) - INTERVAL 72 HOURS) FROM behavior_feed)
QUALIFY recency <= 25
