-- Every rule version with its terms, its status, and its age from 1 for the current one.
SELECT *, list_distinct([word FOR word IN string_split(coalesce(words, ''), ' ') IF word <> '']) AS terms,
    CASE
        WHEN rule_state <> 0 THEN 'off'
        WHEN threshold < 1 THEN 'bad_threshold'
        WHEN replace(coalesce(words, ''), ' ', '') = '' THEN 'no_words'
        ELSE 'active'
    END AS status,
    row_number() OVER (PARTITION BY rule_id ORDER BY edit_id DESC) AS age,
    count(*) OVER (PARTITION BY rule_id) AS versions
FROM alarm_rules
