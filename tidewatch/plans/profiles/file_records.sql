-- The lines of the address and phone files that have two fields.
SELECT line_id, origin, fields[1] AS user_name, fields[2] AS content
FROM (SELECT *, string_split(rtrim(line, ' '), ' ') AS fields FROM profile_lines)
WHERE origin IN ('address_file', 'phone_file') AND len(fields) >= 2
