-- Each message's event time at UTC+8.
-- uses: valid_events
WITH seconds AS (
    SELECT DISTINCT msg_id, event_ms // 1000 - (event_ms % 1000 < 0)::INTEGER AS event_s FROM valid_events
), clocks AS (
    SELECT *, CASE WHEN event_s + 28800 BETWEEN -62135596800 AND 253402300799
        THEN make_timestamp((event_s + 28800) * 1000000) END AS wall_clock
    FROM seconds
)
SELECT msg_id, event_s, strftime(wall_clock, '%Y-%m-%d %H:%M:%S') AS local_text,
    strftime(wall_clock, '%Y%m') AS local_month, epoch(wall_clock::DATE)::BIGINT - 28800 AS day_start_s,
    day_start_s + 86400 AS day_end_s
FROM clocks
