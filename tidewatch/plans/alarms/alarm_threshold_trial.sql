-- How often each rule fires under multiples of its threshold.
-- uses: raised_alarms, active_rule_terms
SELECT rule_id, factor, threshold::BIGINT * factor AS trial_threshold, count(alarm_no) AS alarms,
    min(alarm_period) AS first_period, max(alarm_period) AS last_period
FROM (SELECT DISTINCT rule_id, threshold, unnest([1, 2, 5, 10, 100]) AS factor FROM active_rule_terms)
LEFT JOIN (FROM raised_alarms WHERE seconds = 3600) USING (rule_id, factor)
GROUP BY ALL
