-- The addresses of the file and of the topic.
-- uses: file_records, tagged_records
SELECT user_name, content AS address, origin FROM file_records WHERE origin = 'address_file'
UNION ALL
SELECT user_name, content, 'topic' FROM tagged_records WHERE tag = 0
