-- The tokens of two or more Han characters that are not in the lexicon.
SELECT word, count(DISTINCT msg_id) AS reviews, count(DISTINCT game_id) AS games
FROM (SELECT msg_id, game_id, unnest(string_split(review_seg, chr(9))) AS word FROM segmented_reviews)
ANTI JOIN (FROM word_lists WHERE list_name = 'lexicon') USING (word)
WHERE regexp_full_match(word, '[\x{4E00}-\x{9FBF}]{2,}')
GROUP BY word
