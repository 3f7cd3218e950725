-- Each active rule's score over all reviews.
-- uses: rule_term_counts, active_rule_terms
SELECT rule_id, game_id, threshold, sum(hits)::BIGINT AS total_hits,
    total_hits / if(rule_type = 0, count(*), 1) AS score, score >= threshold AS fires,
    string_agg(word || ':' || hits, ' ' ORDER BY word) AS words_freq
FROM rule_term_counts JOIN active_rule_terms USING (game_id, rule_id, word)
GROUP BY rule_id, game_id, threshold, rule_type
