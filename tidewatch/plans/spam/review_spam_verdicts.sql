-- The verdict on each segmented review.
-- uses: judged_reviews, spam_pattern_expansion
SELECT msg_id, reason, pattern_id, topic
FROM judged_reviews LEFT JOIN spam_pattern_expansion USING (pattern_id)
WHERE feed = 'segmented'
