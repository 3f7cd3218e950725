-- The total of every distinct line.
SELECT line, count(*) AS total FROM text_lines WHERE line IS NOT NULL GROUP BY line
