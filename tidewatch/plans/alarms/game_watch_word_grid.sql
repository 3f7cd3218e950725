-- The review count of every monitored game and watched word.
WITH tokens AS (
    SELECT msg_id, game_id, unnest(list_distinct(string_split(review_seg, chr(9)))) AS word FROM segmented_reviews
), cells AS (
    SELECT DISTINCT game_id, word FROM monitor_games, word_lists WHERE list_name = 'watch' AND word <> ''
)
SELECT game_id, word, count(msg_id) AS reviews FROM cells LEFT JOIN tokens USING (game_id, word) GROUP BY ALL
