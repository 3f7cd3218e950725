-- The comments per watched word and day of posting, and the last week's share of them.
-- uses: comment_watch_words
WITH dated AS (
    SELECT msg_id, make_timestamp(epoch_us(coalesce(posted_at, arrived_at)))::DATE AS count_date,
        arrived_at >= max(arrived_at) OVER () - INTERVAL 168 HOURS AS is_new
    FROM comment_feed
)
SELECT word, count_date, strftime(count_date, '%Y%m') AS count_month, count(*) AS comments,
    count(*) FILTER (is_new) AS added
FROM dated JOIN comment_watch_words USING (msg_id)
GROUP BY ALL
