-- The alarm that each matching review went into.
-- uses: matches_by_alarm
SELECT rule_id, msg_id, alarm_period AS alarm_batch_start, list(word ORDER BY word) AS matched_words
FROM matches_by_alarm
WHERE feed = 'segmented' AND seconds = 3
GROUP BY ALL
