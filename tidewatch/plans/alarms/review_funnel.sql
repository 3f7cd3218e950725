-- Per day, what became of every raw review.
-- uses: review_validation, judged_reviews, review_phrases, active_rule_terms
WITH matching AS (
    SELECT DISTINCT msg_id FROM review_phrases JOIN active_rule_terms USING (game_id, word) WHERE feed = 'intake'
)
SELECT make_timestamp(epoch_us(f.arrived_at))::DATE AS review_date, count(*) AS received, count(v.reason) AS invalid,
    count(*) FILTER (v.reason IS NULL AND j.msg_id IS NULL) AS unmonitored, count(j.reason) AS spam,
    count(j.msg_id) - count(j.reason) AS kept, count(m.msg_id) AS "matched"
FROM review_feed f
JOIN review_validation v ON v.msg_id = f.msg_id
LEFT JOIN judged_reviews j ON j.msg_id = f.msg_id AND j.feed = 'intake'
LEFT JOIN matching m ON m.msg_id = f.msg_id
GROUP BY review_date
