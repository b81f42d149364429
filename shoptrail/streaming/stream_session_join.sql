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
SELECT user_id,
       session_id,
       page,
       transaction_kind,
       timestamp_page,
       timestamp_trans,
       timestamp_trans - timestamp_page AS timestamp_delta
FROM timely_views JOIN timely_trans USING (user_id, session_id)
WHERE timestamp_delta BETWEEN 0 AND 1800
