-- The segmented reviews and those of the intake, with their cleaned text and the tests before the patterns.
-- uses: review_intake_stream
WITH reviews AS (
    SELECT 'segmented' AS feed, msg_id, arrived_at, game_id, review, review_seg FROM segmented_reviews
    UNION ALL
    SELECT 'intake', msg_id, arrived_at, game_id, review, review_seg
    FROM review_intake_stream JOIN review_feed USING (msg_id)
)
SELECT *, regexp_replace(review, '<[^>]+>', '', 'g') AS tagless,
    if(tagless = review, review, regexp_replace(tagless, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS cleaned,
    CASE
        WHEN review IS NULL OR review_seg IS NULL THEN 'malformed'
        WHEN NOT regexp_matches(review, '[\x{4E00}-\x{9FBF}]') THEN 'no_han'
        WHEN length(cleaned) >= 10000 THEN 'too_long'
    END AS early_reason
FROM reviews
