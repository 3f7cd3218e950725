-- The alarms when rules are tested once an hour.
-- uses: raised_alarms
SELECT rule_id, alarm_no, game_id, alarm_period AS period_start, total_hits, words_freq
FROM raised_alarms
WHERE seconds = 3600 AND factor = 1
