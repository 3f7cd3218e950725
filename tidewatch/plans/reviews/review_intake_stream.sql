-- The valid reviews of monitored games, named and segmented.
-- uses: valid_reviews, monitored_game_load, longest_match_tokens
SELECT msg_id, game_id::VARCHAR AS msg_key, game_id, game_name, review, array_to_string(tokens, chr(9)) AS review_seg
FROM valid_reviews JOIN monitored_game_load USING (game_id) JOIN longest_match_tokens USING (msg_id)
WHERE feed = 'reviews'
