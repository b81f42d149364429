WITH valid_views AS (
    SELECT * FROM view_feed
    WHERE length(user_id) <= 50 AND length(session_id) <= 50 AND length(page) <= 50
      AND timestamp_page BETWEEN -2147483648 AND 2147483647
), valid_trans AS (
    SELECT * FROM trans_feed
    WHERE length(user_id) <= 50 AND length(session_id) <= 50 AND length(transaction_kind) <= 1
      AND timestamp_trans BETWEEN -2147483648 AND 2147483647
), picked AS (
    SELECT page
    FROM valid_views JOIN valid_trans USING (user_id, session_id)
    QUALIFY rank() OVER (
        PARTITION BY user_id, session_id ORDER BY timestamp_trans::BIGINT - timestamp_page
    ) = 1
)
SELECT page, count(*) AS trans_per_page FROM picked GROUP BY page
