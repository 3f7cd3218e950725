-- For each event, the 25 newest of its user and item that had arrived before it and were at most 72 hours old.
-- uses: valid_events
SELECT msg_id, user_name, item, coalesce(len(kept), 0)::INTEGER AS prior_events, list_min(kept) AS oldest_ms,
    list_max(kept) AS newest_ms
FROM (
    SELECT own.msg_id, own.user_name, own.item, max(past.event_ms, 25) AS kept
    FROM (SELECT DISTINCT * FROM valid_events) own
    LEFT JOIN valid_events past
        ON past.user_name = own.user_name AND past.item = own.item AND past.arrived_at < own.arrived_at
        AND past.event_ms::HUGEINT * 1000 >= epoch_us(own.arrived_at) - 259_200_000_000
    GROUP BY ALL
)
