-- The ranked words of each three seconds.
-- uses: folder_word_count_stream
SELECT batch_start, word, occurrences,
    row_number() OVER (PARTITION BY batch_start ORDER BY occurrences DESC, word) AS word_rank
FROM folder_word_count_stream
