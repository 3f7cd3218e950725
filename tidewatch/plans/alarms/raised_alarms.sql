-- The alarms of each feed, period length and threshold factor, with their rule and counts.
-- uses: matches_by_alarm, active_rule_terms, rule_versions
WITH counts AS (
    SELECT feed, seconds, factor, rule_id, alarm_no, alarm_period, t.word, count(*) FILTER (m.word = t.word) AS hits
    FROM matches_by_alarm m JOIN active_rule_terms t USING (rule_id)
    WHERE alarm_period IS NOT NULL
    GROUP BY ALL
)
SELECT feed, seconds, factor, rule_id, alarm_no, alarm_period, game_id, game_name, rule_name, words,
    sum(hits)::BIGINT AS total_hits, string_agg(word || ':' || hits, ' ' ORDER BY word) AS words_freq
FROM counts JOIN rule_versions USING (rule_id)
WHERE age = 1
GROUP BY ALL
