-- Each review without its tags, and as plain text.
WITH stripped AS (
    SELECT msg_id, review, regexp_replace(review, '<[^>]+>', '', 'g') AS tagless,
        review
            .regexp_replace('(?is)<script[^>]*>.*?</script>', '', 'g')
            .regexp_replace('(?is)<style[^>]*>.*?</style>', '', 'g')
            .regexp_replace('<[^>]+>', '', 'g') AS plain
    FROM segmented_reviews
)
SELECT msg_id,
    if(tagless = review, review, regexp_replace(tagless, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS without_tags,
    regexp_replace(plain, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS plain_text
FROM stripped
