-- The word counts of each second.
-- uses: word_uses
SELECT to_timestamp(epoch_us(arrived_at) // 1_000_000) AS batch_start, word, count(*) AS occurrences
FROM word_uses
GROUP BY ALL
