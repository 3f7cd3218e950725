-- Each review and usable pattern that is found in it. A pattern of leading lookaheads is tested as one
-- match per lookahead, and "." is spelled out to stop at every line break that Java knows.
-- uses: spam_pattern_expansion, screened_reviews
WITH patterns AS (
    SELECT pattern_id, replace(expanded, '.*', '[^\n\r\x{85}\x{2028}\x{2029}]*') AS regex,
        CASE
            WHEN starts_with(regex, '^(?=') THEN ['^(' || part || ')' FOR part IN string_split(regex[5:-2], ')(?=')]
            ELSE [regex]
        END AS conditions
    FROM spam_pattern_expansion
    WHERE status = 'usable'
)
SELECT feed, msg_id, pattern_id
FROM screened_reviews, (SELECT pattern_id, unnest(conditions) AS condition FROM patterns)
WHERE early_reason IS NULL
GROUP BY feed, msg_id, pattern_id
HAVING bool_and(regexp_matches(cleaned, condition))
