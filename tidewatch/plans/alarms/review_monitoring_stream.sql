-- The alarms on the raw reviews, with their messages.
-- uses: raised_alarms
SELECT rule_id, alarm_period AS batch_start, game_id, words_freq, total_hits,
    concat('[Alarm] 游戏', game_name, '报警: ', rule_name, ' (rule_id: ', rule_id, ')') AS message
FROM raised_alarms
WHERE feed = 'intake'
