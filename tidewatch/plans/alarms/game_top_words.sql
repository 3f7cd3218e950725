-- Each game's ten most mentioned Han words.
-- uses: judged_reviews, active_rule_terms
WITH tokens AS (
    SELECT game_id, unnest(list_distinct(string_split(review_seg, chr(9)))) AS word
    FROM judged_reviews
    WHERE feed = 'segmented' AND reason IS NULL
), counts AS (
    SELECT game_id, word, count(*) AS reviews FROM tokens WHERE regexp_matches(word, '[\x{4E00}-\x{9FBF}]') GROUP BY ALL
)
SELECT game_id, row_number() OVER (PARTITION BY game_id ORDER BY reviews DESC, word)::INTEGER AS word_rank,
    word, reviews, EXISTS (FROM active_rule_terms t WHERE t.game_id = c.game_id AND t.word = c.word) AS in_rule
FROM counts c
QUALIFY word_rank <= 10
