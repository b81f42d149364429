SELECT page, count(DISTINCT (user_id, session_id)) AS user_per_page_count
FROM staged_views
GROUP BY page
