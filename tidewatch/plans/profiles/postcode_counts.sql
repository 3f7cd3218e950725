-- The addresses per postcode.
SELECT string_split(string_split(line, ' ')[2], '#')[2] AS postcode, count(*) AS addresses
FROM profile_lines
WHERE origin = 'address_file' AND postcode <> ''
GROUP BY postcode
