WITH timely_views AS (
    SELECT * FROM view_feed
    WHERE length(user_id) <= 50 AND length(session_id) <= 50 AND length(page) <= 50
      AND timestamp_page BETWEEN -2147483648 AND 2147483647
      AND abs(floor(epoch_us(received_at) / 1e6) - timestamp_page) <= 3600
), paused AS (
    SELECT *,
           timestamp_page - lag(timestamp_page) OVER (PARTITION BY user_id ORDER BY timestamp_page)
               AS pause
    FROM timely_views
), numbered AS (
    SELECT *,
           count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY timestamp_page)
               AS visit_no
    FROM paused
)
SELECT user_id,
       min(timestamp_page) AS start_time,
       max(timestamp_page) AS end_time,
       count(*) AS view_count
FROM numbered
GROUP BY user_id, visit_no
