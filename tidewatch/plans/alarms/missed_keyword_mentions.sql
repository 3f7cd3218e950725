-- The reviews that hold each rule word as text, and those of them in which it is no phrase of tokens.
-- uses: judged_reviews, review_phrases, active_rule_terms
SELECT r.game_id, t.word, count(*) AS mentions, count(*) - count(p.msg_id) AS missed
FROM judged_reviews r
JOIN (SELECT DISTINCT game_id, word FROM active_rule_terms) t ON t.game_id = r.game_id
LEFT JOIN review_phrases p ON p.feed = r.feed AND p.msg_id = r.msg_id AND p.word = t.word
WHERE r.feed = 'segmented' AND r.reason IS NULL AND contains(replace(review_seg, chr(9), ''), t.word)
GROUP BY ALL
