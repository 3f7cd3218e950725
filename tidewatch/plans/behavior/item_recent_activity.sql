-- Activity per item in the bounded histories.
-- uses: recent_history
SELECT item, count(DISTINCT user_name) AS user_count, count(*) AS event_count,
    count(*) FILTER (recency = 25) AS full_users, max(event_ms) AS newest_ms
FROM recent_history
GROUP BY item
