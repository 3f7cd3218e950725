-- The word counts of each three seconds, with their text form.
-- uses: word_uses
SELECT to_timestamp(epoch_us(arrived_at) // 3_000_000 * 3) AS batch_start, word, count(*) AS occurrences,
    '(' || word || ',' || count(*) || ')' AS saved_line
FROM word_uses
GROUP BY batch_start, word
