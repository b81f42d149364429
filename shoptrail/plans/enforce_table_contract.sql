WITH feeds AS (
    SELECT 'views' AS log_name, user_id, session_id, timestamp_page AS event_time, page AS detail,
           received_at, 50 AS detail_limit
    FROM view_feed
    UNION ALL
    SELECT 'trans', user_id, session_id, timestamp_trans, transaction_kind, received_at, 1
    FROM trans_feed
), checked AS (
    SELECT *,
           concat_ws(
               ',',
               if(length(user_id) <= 50, NULL, 'user_id'),
               if(length(session_id) <= 50, NULL, 'session_id'),
               if(event_time BETWEEN -2147483648 AND 2147483647, NULL, 'event_time'),
               if(length(detail) <= detail_limit, NULL, 'detail')
           ) AS failing
    FROM feeds
)
SELECT * EXCLUDE (detail_limit, failing), failing = '' AS is_valid, nullif(failing, '') AS faults
FROM checked
