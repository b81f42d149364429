SELECT user_id, session_id, page, count(*) AS page_count
FROM staged_views
GROUP BY user_id, session_id, page
