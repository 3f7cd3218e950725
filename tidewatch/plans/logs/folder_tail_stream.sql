-- The lines of the files that landed more than seven days after the first.
SELECT file_name, line_no, line
FROM log_lines
QUALIFY min(arrived_at) OVER (PARTITION BY file_name) > min(arrived_at) OVER () + INTERVAL 168 HOURS
