-- Each stored alarm, sent once if it was unsent, with its newest valid verdict.
SELECT alarm_id, rule_id, game_id, if(has_sent = 0, 1, has_sent) AS has_sent, (alarm.has_sent = 0)::BIGINT AS deliveries,
    if(alarm.has_sent = 0, concat('[Alarm] 游戏', game_name, '报警: ', rule_name, ' (rule_id: ', rule_id, ')'), NULL) AS message,
    coalesce(standing.is_problem, alarm.is_problem) AS is_problem, standing.arrived_at AS judged_at
FROM stored_alarms alarm
LEFT JOIN (
    SELECT DISTINCT ON (alarm_id) * FROM alarm_verdicts WHERE is_problem IN (-1, 0, 1)
    ORDER BY alarm_id, arrived_at DESC, verdict_id DESC
) standing USING (alarm_id)
