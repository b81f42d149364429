WITH feeds AS (
    SELECT 'views' AS log_name, user_id, session_id, timestamp_page AS event_time,
           length(page) <= 50 AS detail_fits, received_at
    FROM view_feed
    UNION ALL
    SELECT 'trans', user_id, session_id, timestamp_trans, length(transaction_kind) <= 1, received_at
    FROM trans_feed
), delays AS (
    SELECT log_name, floor(epoch_us(received_at) / 1e6) - event_time AS delay
    FROM feeds
    WHERE length(user_id) <= 50 AND length(session_id) <= 50 AND detail_fits
      AND event_time BETWEEN -2147483648 AND 2147483647
), tolerances AS (
    SELECT log_name, unnest([60, 600, 3600, 21600, 86400, 604800]) AS tolerance_seconds
    FROM (VALUES ('views'), ('trans')) AS logs (log_name)
)
SELECT log_name,
       tolerance_seconds,
       count(delay) AS valid_rows,
       count(*) FILTER (delay > tolerance_seconds) AS late_rows,
       count(*) FILTER (delay < -tolerance_seconds) AS early_rows,
       (late_rows + early_rows) / nullif(valid_rows, 0) AS untimely_share
FROM tolerances LEFT JOIN delays USING (log_name)
GROUP BY log_name, tolerance_seconds
