-- For every record, the total of its line so far.
SELECT line_id, line, row_number() OVER (PARTITION BY line ORDER BY arrived_at, line_id) AS running_total
FROM text_lines
WHERE line IS NOT NULL
