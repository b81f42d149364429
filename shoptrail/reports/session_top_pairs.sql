WITH pairs AS (
    SELECT user_id,
           session_id,
           page,
           timestamp_page::BIGINT AS timestamp_page,
           timestamp_trans::BIGINT AS timestamp_trans,
           timestamp_trans::BIGINT - timestamp_page AS timestamp_delta
    FROM staged_views JOIN staged_trans USING (user_id, session_id)
)
SELECT 'smallest' AS rule_name, * FROM pairs
QUALIFY rank() OVER (PARTITION BY user_id, session_id ORDER BY timestamp_delta) = 1
UNION ALL
SELECT 'largest', * FROM pairs
QUALIFY rank() OVER (PARTITION BY user_id, session_id ORDER BY timestamp_delta DESC) = 1
UNION ALL
SELECT 'nearest', * FROM pairs
QUALIFY rank() OVER (PARTITION BY user_id, session_id ORDER BY abs(timestamp_delta)) = 1
