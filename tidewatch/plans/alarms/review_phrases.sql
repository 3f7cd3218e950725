-- The distinct runs of one to four adjacent tokens of each review that is no spam.
-- uses: judged_reviews
WITH tokens AS (
    SELECT feed, msg_id, arrived_at, game_id, unnest(listed) AS token, generate_subscripts(listed, 1) AS place
    FROM (SELECT *, string_split(review_seg, chr(9)) AS listed FROM judged_reviews WHERE reason IS NULL)
), runs AS (
    SELECT *, lead(token, 1) OVER review AS b, lead(token, 2) OVER review AS c, lead(token, 3) OVER review AS d
    FROM tokens
    WINDOW review AS (PARTITION BY feed, msg_id ORDER BY place)
)
SELECT DISTINCT feed, msg_id, arrived_at, game_id,
    unnest([token, token || b, token || b || c, token || b || c || d]) AS word
FROM runs
