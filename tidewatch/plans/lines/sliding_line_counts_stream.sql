-- Each line's count in windows of 20 seconds that start every 10.
SELECT to_timestamp(begins) AS window_start, to_timestamp(begins + 20) AS window_end, count(*) AS occurrences, line
FROM (
    SELECT line, epoch_us(arrived_at) // 10_000_000 * 10 - unnest([0, 10]) AS begins
    FROM text_lines
    WHERE line IS NOT NULL
)
GROUP BY ALL
