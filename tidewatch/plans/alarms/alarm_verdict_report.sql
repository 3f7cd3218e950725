-- Per game and rule, the final verdicts on its alarms and the median wait for a first decision.
-- uses: alarm_delivery_stream
SELECT final.game_id, final.rule_id, count(*) AS alarms, count(*) FILTER (final.is_problem = 1) AS confirmed,
    count(*) FILTER (final.is_problem = 0) AS dismissed, alarms - confirmed - dismissed AS unconfirmed,
    confirmed / nullif(confirmed + dismissed, 0) AS confirmed_share,
    median(greatest(decided_us - epoch_us(raised_at), 0) / 1e6) FILTER (decided_us IS NOT NULL) AS median_wait_s
FROM alarm_delivery_stream final
JOIN stored_alarms USING (alarm_id)
LEFT JOIN (
    SELECT alarm_id, epoch_us(min(arrived_at)) AS decided_us FROM alarm_verdicts WHERE is_problem IN (0, 1) GROUP BY ALL
) USING (alarm_id)
GROUP BY final.game_id, final.rule_id
