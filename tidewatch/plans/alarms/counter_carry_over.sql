-- The counters of each rule's previous version, moved onto its current one.
-- uses: rule_versions, review_phrases, active_rule_terms
WITH old_terms AS (
    SELECT game_id, rule_id, unnest(terms) AS word
    FROM rule_versions
    WHERE age = least(versions, 2) AND status = 'active'
), old_counters AS (
    SELECT game_id, rule_id, word, count(msg_id) AS old_hits
    FROM old_terms LEFT JOIN (FROM review_phrases WHERE feed = 'segmented') USING (game_id, word)
    GROUP BY ALL
)
SELECT game_id, rule_id, word, coalesce(old_hits, 0) AS hits, old_hits IS NOT NULL AS carried
FROM active_rule_terms LEFT JOIN old_counters USING (game_id, rule_id, word)
