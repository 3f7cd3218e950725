-- Each rule's status, whether its game is monitored, and its words without hits.
-- uses: rule_versions, rule_term_counts
SELECT rule_id, game_id, status, game_id IN (SELECT game_id FROM monitor_games) AS monitored,
    CASE WHEN status = 'active' THEN coalesce(silent, []) END AS silent_words
FROM rule_versions
LEFT JOIN (SELECT rule_id, list(word ORDER BY word) AS silent FROM rule_term_counts WHERE hits = 0 GROUP BY rule_id)
    USING (rule_id)
WHERE age = 1
