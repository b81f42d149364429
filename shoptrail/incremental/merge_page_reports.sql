WITH valid_views AS (
    SELECT * FROM view_feed
    WHERE length(user_id) <= 50 AND length(session_id) <= 50 AND length(page) <= 50
      AND timestamp_page BETWEEN -2147483648 AND 2147483647
), merged AS (
    SELECT user_id, session_id, timestamp_page, page, false AS is_new FROM staged_views
    UNION ALL
    SELECT user_id, session_id, timestamp_page, page, true FROM valid_views
)
SELECT page,
       count(*) AS page_count,
       rank() OVER (ORDER BY count(*) DESC)::INT AS rank,
       count(DISTINCT (user_id, session_id)) AS user_per_page_count,
       CASE WHEN bool_and(is_new) THEN 'inserted'
            WHEN bool_or(is_new) THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM merged
GROUP BY page
