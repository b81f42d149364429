WITH valid_views AS (
    SELECT * FROM view_feed
    WHERE length(user_id) <= 50 AND length(session_id) <= 50 AND length(page) <= 50
      AND timestamp_page BETWEEN -2147483648 AND 2147483647
)
SELECT page, count(*) AS page_count, rank() OVER (ORDER BY count(*) DESC)::INT AS rank
FROM valid_views
GROUP BY page
