-- Each valid review with the highest entry of its game that was added by the start of its hour.
-- uses: valid_reviews
SELECT msg_id, game_id, entry_id, game_name
FROM valid_reviews JOIN monitor_games USING (game_id)
WHERE epoch_us(added_at) <= epoch_us(arrived_at) // 3_600_000_000 * 3_600_000_000
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY entry_id DESC) = 1
