-- The live cells of the family "info" as rows.
-- uses: cell_deletion
SELECT row_key, max(cell_value) FILTER (qualifier = 'name') AS info_name,
    max(cell_value) FILTER (qualifier = 'city') AS info_city, max(cell_value) FILTER (qualifier = 'level') AS info_level
FROM cell_deletion
WHERE family = 'info'
GROUP BY row_key
