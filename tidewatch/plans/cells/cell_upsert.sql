-- The newest put of each cell.
SELECT row_key, family, qualifier, version_ms, cell_value
FROM cell_requests
WHERE op = 'put'
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version_ms DESC, request_id DESC) = 1
