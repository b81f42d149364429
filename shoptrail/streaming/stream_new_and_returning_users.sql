WITH valid_views AS (
    SELECT * FROM view_feed
    WHERE length(user_id) <= 50 AND length(session_id) <= 50 AND length(page) <= 50
      AND timestamp_page BETWEEN -2147483648 AND 2147483647
), classed AS (
    SELECT DATE '1970-01-01' + floor(timestamp_page / 86400)::INT AS event_date,
           CASE WHEN user_id IN (SELECT user_id FROM staged_trans) THEN 'buyer'
                WHEN user_id IN (SELECT user_id FROM staged_views) THEN 'visitor'
                ELSE 'new' END AS user_class,
           user_id
    FROM valid_views
)
SELECT event_date, user_class, count(*) AS view_count, count(DISTINCT user_id) AS user_count
FROM classed
GROUP BY event_date, user_class
