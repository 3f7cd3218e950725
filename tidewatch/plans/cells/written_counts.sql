-- Each put to the statistics family once, with its value if that is a count.
SELECT DISTINCT request_id, row_key, qualifier,
    CASE WHEN regexp_full_match(cell_value, '[+-]?[0-9]+') THEN TRY_CAST(cell_value AS INTEGER)::BIGINT END AS amount
FROM cell_requests
WHERE op = 'put' AND family = 'statistics'
