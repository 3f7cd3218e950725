-- Every raw review, decoded or with the reason why it is invalid.
WITH objects AS (
    SELECT msg_id,
        CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM review_feed
), judged AS (
    SELECT msg_id, doc ->> 'gameId' AS id, doc ->> 'review' AS review,
        CASE
            WHEN doc IS NULL THEN 'bad_json'
            WHEN json_type(doc, 'gameId') IS DISTINCT FROM 'VARCHAR'
                OR json_type(doc, 'review') IS DISTINCT FROM 'VARCHAR' THEN 'bad_fields'
            WHEN NOT regexp_full_match(id, '[+-]?[0-9]+') OR TRY_CAST(id AS INTEGER) IS NULL THEN 'bad_game_id'
            WHEN NOT regexp_matches(review, '[^\x00-\x20]') THEN 'blank_review'
        END AS reason
    FROM objects
)
SELECT msg_id, CASE WHEN reason IS NULL THEN id::BIGINT END AS game_id,
    CASE WHEN reason IS NULL THEN review END AS review, reason
FROM judged
