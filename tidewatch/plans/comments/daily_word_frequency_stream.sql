-- The comments per watched word and day of arrival.
-- uses: comment_watch_words
SELECT word, count_date, strftime(count_date, '%Y%m') AS count_month, count(*) AS comments
FROM (SELECT msg_id, make_timestamp(epoch_us(arrived_at))::DATE AS count_date FROM comment_feed)
JOIN comment_watch_words USING (msg_id)
GROUP BY ALL
