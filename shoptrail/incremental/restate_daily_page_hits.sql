WITH valid_views AS (
    SELECT * FROM view_feed
    WHERE length(user_id) <= 50 AND length(session_id) <= 50 AND length(page) <= 50
      AND timestamp_page BETWEEN -2147483648 AND 2147483647
), merged AS (
    SELECT user_id, session_id, timestamp_page, page, false AS is_new FROM staged_views
    UNION ALL
    SELECT user_id, session_id, timestamp_page, page, true FROM valid_views
), daily AS (
    SELECT DATE '1970-01-01' + floor(timestamp_page / 86400)::INT AS event_date,
           page,
           count(*) AS page_count,
           count(*) FILTER (is_new) AS added_views
    FROM merged
    GROUP BY event_date, page
)
SELECT *,
       bool_or(added_views > 0) OVER same_day AND bool_or(added_views < page_count) OVER same_day
           AS restated
FROM daily
WINDOW same_day AS (PARTITION BY event_date)
