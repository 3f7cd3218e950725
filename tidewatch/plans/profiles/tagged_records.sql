-- The address (tag 0) and phone (tag 1) records of the topic.
SELECT line_id, arrived_at, fields[1] AS user_name, fields[2] AS content, TRY_CAST(fields[3] AS INTEGER) AS tag
FROM (SELECT *, string_split(line, chr(9)) AS fields FROM profile_lines WHERE origin = 'topic')
WHERE regexp_full_match(fields[3], '[+-]?[0-9]+') AND tag IN (0, 1)
