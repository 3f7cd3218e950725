-- The first copy of each valid review.
-- uses: valid_reviews
SELECT * FROM valid_reviews QUALIFY row_number() OVER (PARTITION BY game_id, review ORDER BY arrived_at, msg_id) = 1
