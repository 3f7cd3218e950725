-- The history of every user who commented.
-- uses: recent_history
WITH histories AS (
    SELECT user_name, list({'item': item, 'event_ms': event_ms} ORDER BY item, event_ms) AS history
    FROM recent_history
    GROUP BY user_name
)
SELECT user_name, history IS NOT NULL AS found, len(history)::INTEGER AS entries, history
FROM (SELECT DISTINCT user_name FROM comment_feed WHERE user_name IS NOT NULL) LEFT JOIN histories USING (user_name)
