-- Each page without its scripts, styles and tags.
SELECT page_id,
    html
        .regexp_replace('(?is)<script[^>]*>.*?</script>', '', 'g')
        .regexp_replace('(?is)<style[^>]*>.*?</style>', '', 'g')
        .regexp_replace('<[^>]+>', '', 'g')
        .regexp_replace('^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS plain_text,
    length(plain_text)::INTEGER AS text_length
FROM pages
