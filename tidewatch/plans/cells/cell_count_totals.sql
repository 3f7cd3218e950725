-- The sum of all counts written to each cell.
-- uses: written_counts
SELECT row_key, qualifier, coalesce(sum(amount), 0)::BIGINT AS total, count(amount) AS counted,
    count(*) - count(amount) AS skipped
FROM written_counts
GROUP BY ALL
