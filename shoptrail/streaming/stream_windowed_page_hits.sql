WITH timely_views AS (
    SELECT * FROM view_feed
    WHERE length(user_id) <= 50 AND length(session_id) <= 50 AND length(page) <= 50
      AND timestamp_page BETWEEN -2147483648 AND 2147483647
      AND abs(floor(epoch_us(received_at) / 1e6) - timestamp_page) <= 3600
)
SELECT to_timestamp(floor(timestamp_page / 3600) * 3600) AS window_start,
       page,
       count(*) AS page_count
FROM timely_views
GROUP BY window_start, page
