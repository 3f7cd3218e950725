-- One row per active rule and word.
-- uses: rule_versions
SELECT rule_id, unnest(terms) AS word, game_id, rule_type, threshold, len(terms)::INTEGER AS term_count
FROM rule_versions
WHERE age = 1 AND status = 'active'
