-- All addresses numbered by name.
-- uses: file_records
SELECT line_id, row_number() OVER (ORDER BY user_name, line_id) AS sort_no, user_name, content AS address
FROM file_records
WHERE origin = 'address_file'
