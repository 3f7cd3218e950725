-- The cells whose newest put or delete is a put.
SELECT row_key, family, qualifier, version_ms, cell_value
FROM cell_requests
WHERE op IN ('put', 'delete')
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version_ms DESC, request_id DESC) = 1
    AND op = 'put'
