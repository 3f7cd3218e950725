-- The reviews of both feeds with the first spam test that they fail.
-- uses: screened_reviews, pattern_finds
SELECT feed, msg_id, arrived_at, game_id, review_seg, pattern_id,
    coalesce(early_reason, CASE WHEN pattern_id IS NOT NULL THEN 'pattern' END) AS reason
FROM screened_reviews
LEFT JOIN (SELECT feed, msg_id, min(pattern_id) AS pattern_id FROM pattern_finds GROUP BY ALL) USING (feed, msg_id)
