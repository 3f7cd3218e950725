-- The watched words among each comment's tokens.
-- uses: comment_segmentation
SELECT DISTINCT msg_id, word
FROM (SELECT msg_id, unnest(tokens) AS word FROM comment_segmentation) JOIN word_lists USING (word)
WHERE list_name = 'watch'
