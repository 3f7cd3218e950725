-- The alarms on the segmented reviews when rules are tested every three seconds.
-- uses: raised_alarms
SELECT rule_id, alarm_period AS batch_start, game_id, game_name, rule_name, words, words_freq,
    0 AS has_sent, -1 AS is_problem
FROM raised_alarms
WHERE feed = 'segmented' AND seconds = 3
