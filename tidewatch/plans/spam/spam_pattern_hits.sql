-- How many reviews each usable pattern finds, decides and finds alone.
-- uses: pattern_finds, spam_pattern_expansion
WITH finds AS (
    SELECT msg_id, pattern_id, min(pattern_id) OVER review AS lowest, count(*) OVER review AS patterns
    FROM pattern_finds
    WHERE feed = 'segmented'
    WINDOW review AS (PARTITION BY msg_id)
)
SELECT pattern_id, topic, count(msg_id) AS found, count(*) FILTER (lowest = pattern_id) AS decided,
    count(*) FILTER (patterns = 1) AS alone
FROM spam_pattern_expansion LEFT JOIN finds USING (pattern_id)
WHERE status = 'usable'
GROUP BY pattern_id, topic
