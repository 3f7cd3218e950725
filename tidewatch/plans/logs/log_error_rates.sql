-- Lines, warnings and errors per day and method.
-- uses: log_entries
SELECT make_timestamp(epoch_us(arrived_at))::DATE AS log_date, method, count(*) AS line_count,
    count(*) FILTER (log_level = '[warn]') AS warnings, count(*) FILTER (log_level = '[error]') AS errors,
    errors / line_count AS error_rate
FROM log_entries
GROUP BY log_date, method
