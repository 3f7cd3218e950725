-- The rejected reviews with their day.
-- uses: review_spam_verdicts
SELECT msg_id, make_timestamp(epoch_us(arrived_at))::DATE AS reject_date, reason, game_id, game_name, review, review_seg
FROM review_spam_verdicts JOIN segmented_reviews USING (msg_id)
WHERE reason IS NOT NULL
