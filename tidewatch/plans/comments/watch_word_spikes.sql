-- The daily counts of at least 3 that are twice the word's mean over the days with comments in the week before.
-- uses: daily_word_frequency_stream
SELECT today.word, today.count_date, today.comments, avg(coalesce(earlier.comments, 0)) AS usual
FROM daily_word_frequency_stream today
JOIN (SELECT DISTINCT make_timestamp(epoch_us(arrived_at))::DATE AS day FROM comment_feed) observed
    ON today.count_date - observed.day BETWEEN 1 AND 7
LEFT JOIN daily_word_frequency_stream earlier ON earlier.word = today.word AND earlier.count_date = observed.day
GROUP BY ALL
HAVING today.comments >= 3 AND today.comments >= 2 * usual
