-- Every raw review that came more than seven days after the first, keyed by its game if it is valid.
-- uses: review_validation
SELECT msg_id, arrived_at, coalesce(game_id::VARCHAR, msg_key) AS msg_key, payload
FROM review_feed JOIN review_validation USING (msg_id)
WHERE arrived_at > (SELECT min(arrived_at) + INTERVAL 168 HOURS FROM review_feed)
