-- The counters that remain after the last three seconds.
-- uses: matches_by_alarm, active_rule_terms
SELECT game_id, rule_id, t.word, count(*) FILTER (m.word = t.word AND alarm_period IS NULL) AS pending_hits,
    count(DISTINCT alarm_period) AS alarms, max(alarm_period) AS last_alarm_batch
FROM active_rule_terms t
LEFT JOIN (FROM matches_by_alarm WHERE feed = 'segmented' AND seconds = 3) m USING (rule_id)
GROUP BY ALL
