-- The warnings and errors.
-- uses: log_entries
SELECT * EXCLUDE (arrived_at) FROM log_entries WHERE log_level IN ('[error]', '[warn]')
