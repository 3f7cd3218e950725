-- The sliding counts of the windows that ended at least 30 seconds before the last line arrived.
-- uses: sliding_line_counts_stream
SELECT *
FROM sliding_line_counts_stream
WHERE window_end <= (SELECT max(arrived_at) - INTERVAL 30 SECONDS FROM text_lines WHERE line IS NOT NULL)
