-- What a consumer that stopped ten minutes before the end reads from its stored offsets.
WITH offsets AS (
    SELECT partition_no, max(msg_offset) + 1 AS reached
    FROM text_lines
    WHERE arrived_at < (SELECT max(arrived_at) - INTERVAL 10 MINUTES FROM text_lines)
    GROUP BY partition_no
)
SELECT partition_no, msg_offset, coalesce(reached, 0) AS start_offset, line
FROM text_lines LEFT JOIN offsets USING (partition_no)
WHERE msg_offset >= start_offset
