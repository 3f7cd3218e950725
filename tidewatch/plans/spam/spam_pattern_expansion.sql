-- Every pattern with its macros expanded. DuckDB has no lookahead, so one is checked as a plain group.
WITH macros AS (
    SELECT macro_name, arg_max(body, entry_id) AS macro_body
    FROM spam_patterns
    WHERE kind = 'macro' AND body IS NOT NULL
    GROUP BY macro_name
), pieces AS (
    SELECT entry_id, unnest(listed) AS piece, generate_subscripts(listed, 1) AS place
    FROM (SELECT entry_id, regexp_extract_all(body, '(?s)<[^>]+>|.') AS listed FROM spam_patterns)
), replaced AS (
    SELECT entry_id, string_agg(if(length(piece) > 1, macro_body, piece), '' ORDER BY place) AS regex,
        bool_or(length(piece) > 1 AND macro_body IS NULL) AS lacks_macro
    FROM pieces LEFT JOIN macros ON piece = macro_name
    GROUP BY entry_id
)
SELECT entry_id AS pattern_id, topic, CASE WHEN NOT lacks_macro THEN regex END AS expanded,
    CASE
        WHEN coalesce(body, '') = '' THEN 'empty'
        WHEN lacks_macro THEN 'unknown_macro'
        WHEN TRY(regexp_matches('', replace(regex, '(?=', '('))) IS NULL THEN 'invalid'
        ELSE 'usable'
    END AS status
FROM spam_patterns LEFT JOIN replaced USING (entry_id)
WHERE kind = 'pattern'
