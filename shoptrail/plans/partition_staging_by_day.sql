WITH staged AS (
    SELECT 'views' AS log_name, user_id, session_id, timestamp_page::BIGINT AS event_time,
           page AS detail, created_on
    FROM staged_views
    UNION ALL
    SELECT 'trans', user_id, session_id, timestamp_trans, transaction_kind, created_on
    FROM staged_trans
)
SELECT log_name,
       DATE '1970-01-01' + floor(event_time / 86400)::INT AS event_date,
       count(*) AS row_count,
       count(DISTINCT created_on) AS load_count,
       min(event_time) AS first_time,
       max(event_time) AS last_time
FROM staged
GROUP BY log_name, event_date
