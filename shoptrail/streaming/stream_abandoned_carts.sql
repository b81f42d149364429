WITH timely_views AS (
    SELECT * FROM view_feed
    WHERE length(user_id) <= 50 AND length(session_id) <= 50 AND length(page) <= 50
      AND timestamp_page BETWEEN -2147483648 AND 2147483647
      AND abs(floor(epoch_us(received_at) / 1e6) - timestamp_page) <= 3600
), timely_trans AS (
    SELECT * FROM trans_feed
    WHERE length(user_id) <= 50 AND length(session_id) <= 50 AND length(transaction_kind) <= 1
      AND timestamp_trans BETWEEN -2147483648 AND 2147483647
      AND abs(floor(epoch_us(received_at) / 1e6) - timestamp_trans) <= 3600
)
SELECT DISTINCT user_id, session_id, timestamp_page
FROM timely_views AS v
WHERE page = '/cart' AND NOT EXISTS (
    SELECT 1 FROM timely_trans AS t
    WHERE t.user_id = v.user_id AND t.session_id = v.session_id
      AND timestamp_trans - timestamp_page BETWEEN 0 AND 1800
)
