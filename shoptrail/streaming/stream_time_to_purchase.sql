WITH valid_views AS (
    SELECT * FROM view_feed
    WHERE length(user_id) <= 50 AND length(session_id) <= 50 AND length(page) <= 50
      AND timestamp_page BETWEEN -2147483648 AND 2147483647
), valid_trans AS (
    SELECT * FROM trans_feed
    WHERE length(user_id) <= 50 AND length(session_id) <= 50 AND length(transaction_kind) <= 1
      AND timestamp_trans BETWEEN -2147483648 AND 2147483647
), picked AS (
    SELECT user_id, timestamp_trans::BIGINT - timestamp_page AS delta
    FROM valid_views JOIN valid_trans USING (user_id, session_id)
    QUALIFY rank() OVER (PARTITION BY user_id, session_id ORDER BY delta DESC) = 1
)
SELECT user_id,
       (sign(sum(delta)) * ((abs(sum(delta)) * 200 + count(*)) // (2 * count(*))))::BIGINT / 100
           AS purchace_time_per_user
FROM picked
GROUP BY user_id
