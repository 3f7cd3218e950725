-- The offset range of each three seconds and partition.
WITH consumed AS (
    SELECT to_timestamp(epoch_us(arrived_at) // 3_000_000 * 3) AS batch_start, partition_no,
        max(msg_offset) + 1 AS reached, count(*) AS messages
    FROM text_lines
    GROUP BY ALL
)
SELECT batch_start, partition_no,
    coalesce(max(reached) OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS from_offset,
    max(reached) OVER so_far AS until_offset, messages
FROM consumed
WINDOW so_far AS (PARTITION BY partition_no ORDER BY batch_start)
