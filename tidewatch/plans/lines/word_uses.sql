-- One row per use of a word, the empty word included.
SELECT arrived_at, unnest(string_split(rtrim(line, ' '), ' ')) AS word
FROM text_lines
WHERE line = '' OR rtrim(line, ' ') <> ''
