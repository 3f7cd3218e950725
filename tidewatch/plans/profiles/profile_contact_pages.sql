-- Each name's addresses and phones in pages of a thousand.
-- uses: file_records
SELECT user_name, page_no, coalesce(list(content ORDER BY content) FILTER (origin = 'address_file'), []) AS addresses,
    coalesce(list(content ORDER BY content) FILTER (origin = 'phone_file'), []) AS phones
FROM (
    SELECT *, (row_number() OVER (PARTITION BY user_name, origin ORDER BY content) + 999) // 1000 AS page_no
    FROM file_records
)
GROUP BY user_name, page_no
