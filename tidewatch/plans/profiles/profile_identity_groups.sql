-- The names that are linked by shared phones, by transitive closure.
-- uses: file_records
WITH RECURSIVE phones AS (
    SELECT DISTINCT user_name, content AS phone FROM file_records WHERE origin = 'phone_file'
), links AS MATERIALIZED (
    SELECT DISTINCT a.user_name AS near, b.user_name AS far FROM phones a JOIN phones b USING (phone) WHERE phone <> ''
), reachable AS (
    SELECT user_name, user_name AS relative_name FROM phones
    UNION
    SELECT user_name, far FROM reachable JOIN links ON near = relative_name
)
SELECT user_name, min(relative_name) AS group_name, count(*) AS group_size FROM reachable GROUP BY user_name
