-- The answer to each get.
-- uses: cell_deletion
SELECT DISTINCT request_id, c.version_ms IS NOT NULL AS found, c.version_ms, c.cell_value
FROM cell_requests LEFT JOIN cell_deletion c USING (row_key, family, qualifier)
WHERE op = 'get'
