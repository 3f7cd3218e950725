-- The comments per word that was on the list at the start of their five minutes.
-- uses: comment_watch_words
SELECT word, count(*) AS comments, min(arrived_at) AS first_counted_at
FROM comment_feed JOIN comment_watch_words found USING (msg_id)
WHERE EXISTS (
    FROM word_lists listed
    WHERE listed.word = found.word AND list_name = 'watch'
        AND (added_at IS NULL OR epoch_us(added_at) <= epoch_us(arrived_at) // 300_000_000 * 300_000_000)
)
GROUP BY word
