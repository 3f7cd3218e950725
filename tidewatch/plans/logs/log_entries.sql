-- The log lines that have three fields.
SELECT file_name, line_no, arrived_at, fields[1] AS log_level, fields[2] AS "method", fields[3] AS content
FROM (SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS fields FROM log_lines)
WHERE len(fields) >= 3
