-- Each name's addresses and phones as two lists.
-- uses: file_records
SELECT user_name, coalesce(list(content ORDER BY content) FILTER (origin = 'address_file'), []) AS addresses,
    coalesce(list(content ORDER BY content) FILTER (origin = 'phone_file'), []) AS phones
FROM file_records
GROUP BY user_name
