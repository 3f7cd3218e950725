-- Every behaviour line with its fields, its time of arrival and the reason why it is malformed.
SELECT msg_id, arrived_at,
    CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+') THEN TRY_CAST(fields[1] AS BIGINT) END AS event_ms,
    fields[2] AS user_name,
    CASE WHEN regexp_full_match(fields[3], '[+-]?[0-9]+') THEN TRY_CAST(fields[3] AS BIGINT) END AS item,
    CASE WHEN fields[3] IS NULL THEN 'short' WHEN event_ms IS NULL THEN 'bad_time' WHEN item IS NULL THEN 'bad_item'
    END AS reason
FROM (SELECT *, string_split(rtrim(payload, chr(9)), chr(9)) AS fields FROM behavior_feed)
