-- The histories stored a day ago, with those of the users who were active since rewritten.
-- uses: valid_events
WITH timed AS (
    SELECT *, arrived_at >= latest - INTERVAL 24 HOURS AS is_new
    FROM valid_events, (SELECT max(arrived_at) AS latest FROM behavior_feed)
), stored_entries AS (
    FROM timed
    WHERE NOT is_new AND event_ms::HUGEINT * 1000 >= epoch_us(latest - INTERVAL 96 HOURS)
    QUALIFY row_number() OVER (PARTITION BY user_name, item ORDER BY event_ms DESC) <= 25
), merged AS (
    SELECT *, bool_or(is_new) OVER (PARTITION BY user_name) AS rewritten
    FROM (FROM stored_entries UNION ALL FROM timed WHERE is_new)
), pruned AS (
    FROM merged
    WHERE NOT rewritten OR event_ms::HUGEINT * 1000 >= epoch_us(latest - INTERVAL 72 HOURS)
    QUALIFY row_number() OVER (PARTITION BY user_name, item ORDER BY event_ms DESC) <= 25
)
SELECT user_name, list({'item': item, 'event_ms': event_ms} ORDER BY item, event_ms) AS history, rewritten
FROM pruned
GROUP BY user_name, rewritten
