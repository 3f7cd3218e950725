-- The rule words that each segmented review mentions.
-- uses: review_phrases, active_rule_terms
SELECT msg_id, rule_id, word, game_id
FROM review_phrases JOIN active_rule_terms USING (game_id, word)
WHERE feed = 'segmented'
