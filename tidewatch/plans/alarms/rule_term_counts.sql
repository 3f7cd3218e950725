-- The number of reviews that mention each word of each active rule.
-- uses: review_term_matches, active_rule_terms
SELECT game_id, rule_id, word, count(msg_id) AS hits
FROM active_rule_terms LEFT JOIN review_term_matches USING (game_id, rule_id, word)
GROUP BY ALL
