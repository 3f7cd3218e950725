-- Each name's latest address and phone on the topic.
-- uses: tagged_records
SELECT user_name, last(content ORDER BY arrived_at, line_id) FILTER (tag = 0) AS address,
    last(content ORDER BY arrived_at, line_id) FILTER (tag = 1) AS phone, max(arrived_at) AS updated_at
FROM tagged_records
GROUP BY user_name
