-- The raw reviews that are valid, with their time of arrival.
-- uses: review_validation
SELECT msg_id, arrived_at, game_id, review FROM review_validation JOIN review_feed USING (msg_id) WHERE reason IS NULL
