-- The occurrences of each word.
-- uses: word_uses
SELECT word, count(*) AS occurrences FROM word_uses GROUP BY word
