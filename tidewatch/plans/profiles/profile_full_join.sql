-- Addresses and phones paired by name, with the unmatched of both.
-- uses: file_records
SELECT user_name, a.content AS address, p.content AS phone,
    CASE WHEN p.line_id IS NULL THEN 'address_only' WHEN a.line_id IS NULL THEN 'phone_only' ELSE 'both' END AS side
FROM (FROM file_records WHERE origin = 'address_file') a
FULL JOIN (FROM file_records WHERE origin = 'phone_file') p USING (user_name)
