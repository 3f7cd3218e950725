-- The comments and valid reviews cut by longest match. The walk from token to token starts at every
-- position that no earlier token can span, which keeps the recursion shallow.
-- uses: valid_reviews
WITH RECURSIVE lexicon AS (
    SELECT DISTINCT word FROM word_lists WHERE list_name = 'lexicon' AND word <> ''
), texts AS MATERIALIZED (
    SELECT DISTINCT 'comments' AS feed, msg_id, replace(body, chr(9), ' ') AS content FROM comment_feed
    UNION ALL
    SELECT 'reviews', msg_id, replace(review, chr(9), ' ') FROM valid_reviews
), letters AS (
    SELECT feed, msg_id, unnest(listed) AS letter, generate_subscripts(listed, 1) AS place
    FROM (SELECT *, regexp_extract_all(content, '(?s).') AS listed FROM texts)
), positions AS MATERIALIZED (
    SELECT *, regexp_matches(letter, '[A-Za-z0-9]') AS in_run,
        count(*) FILTER (NOT regexp_matches(letter, '[A-Za-z0-9]')) OVER reading AS run,
        string_agg(letter, '') OVER (
            reading ROWS BETWEEN CURRENT ROW AND (SELECT coalesce(max(length(word)), 0) FROM lexicon) FOLLOWING
        ) AS ahead
    FROM letters
    WINDOW reading AS (PARTITION BY feed, msg_id ORDER BY place)
), candidates AS (
    SELECT feed, msg_id, place, word AS token, length(word) AS priority
    FROM (SELECT *, unnest([ahead[:size] FOR size IN generate_series(1, length(ahead))]) AS word FROM positions)
    JOIN lexicon USING (word)
    UNION ALL
    SELECT feed, msg_id, place, string_agg(letter, '') OVER (
        PARTITION BY feed, msg_id, run ORDER BY place ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    ), 0
    FROM positions
    WHERE in_run
    UNION ALL
    SELECT feed, msg_id, place, letter, -1 FROM positions
), steps AS MATERIALIZED (
    SELECT feed, msg_id, place, arg_max(token, priority) AS token FROM candidates GROUP BY ALL
), walk AS (
    SELECT * FROM steps
    QUALIFY place >= coalesce(max(place + length(token)) OVER (
        PARTITION BY feed, msg_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0)
    UNION
    SELECT s.* FROM walk w JOIN steps s ON (s.feed, s.msg_id, s.place) = (w.feed, w.msg_id, w.place + length(w.token))
)
SELECT feed, msg_id, coalesce(list(token ORDER BY place) FILTER (token IS NOT NULL), []) AS tokens
FROM texts LEFT JOIN walk USING (feed, msg_id)
GROUP BY feed, msg_id
